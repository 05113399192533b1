"""ledgerkit: warehouse ELT and analytics on Spark DataFrames.

Four workloads share one set of building blocks:

* flights    - daily booking files -> typed one-row-per-ticket fact + calendar,
               and the business questions asked of them;
* admissions - dirty institute/applicant loads -> clean tables, and the nine
               admissions questions in clean, raw and gold form;
* replica    - append-only version logs -> latest-per-key silver views -> a
               denormalised gold table published by version swap;
* orders     - sharded bulk load, manifest load, and tiering of old rows to a
               month-partitioned Parquet archive.

Sub-packages: ``functions`` (Column expressions), ``operators`` (DataFrame to
DataFrame operators), ``sources`` (readers, writers and table publishing),
``plans`` (the jobs and questions) and ``streaming`` (incremental loaders).
"""

__version__ = "0.1.0"
