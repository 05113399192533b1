"""Daily load of landed booking files into the ticket fact.

One entry point, :meth:`DailyBookingLoad.run`, loads whatever has landed since
the last run. It is a Structured Streaming query over the landing folder:

* each landed CSV is read by position as 25 text columns, header skipped;
  its path and modification time become ``batch_file`` and ``landed_at``;
* the stream's checkpoint records which files were read, so a rerun or a
  restart after a stop never reloads a file;
* for each micro-batch (``files_per_batch`` files, in landing order) the
  calendar is first grown from the batch's travel dates, then the batch is
  cleaned and upserted into the fact: the new fact is written as a new
  version and published in one step;
* a file with a value that does not parse stops the load; the fact then holds
  exactly the files before it, also those of the same micro-batch;
* a file counts however late it lands: its age is never a reason to skip it;
* a batch replayed after a failure is recognised by its batch id and skipped;
* with an archive folder, Spark moves each file there only after the batch
  that read it has committed; unread files are never touched.

Within a batch, files are applied in ``(landed_at, batch_file)`` order by
:func:`ledgerkit.plans.flights.clean.fact_from_landed`, which equals loading
them one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.plans.flights.clean import RAW_COLUMNS
from ledgerkit.plans.flights.warehouse import BookingWarehouse
from ledgerkit.sources import fs
from ledgerkit.sources.csv import ANY_FILE_AGE, all_strings


class DailyBookingLoad(BookingWarehouse):
    """The daily booking load: landing folder in, calendar and ticket fact out."""

    def __init__(self, spark: SparkSession, landing: str, warehouse: str, archive: str | None = None,
                 files_per_batch: int = 1, pattern: str = "*.csv"):
        super().__init__(spark, warehouse)
        self.landing = landing.rstrip("/")
        self.archive = archive
        self.files_per_batch = files_per_batch
        self.pattern = pattern
        self.checkpoint = f"{self.root}/_checkpoints/daily_load"
        self.loads = f"{self.root}/_loads"

    def apply_batch(self, raw: DataFrame, batch_id: int) -> None:
        """Load one micro-batch, unless a replay brings it again."""
        done = f"{self.loads}/{batch_id:09d}"
        if fs.exists(self.spark, done):
            return
        raw = raw.persist()
        try:
            self.load(raw)
            fs.touch(self.spark, done)
        finally:
            raw.unpersist()

    def stream(self) -> DataFrame:
        reader = (
            self.spark.readStream.schema(all_strings(RAW_COLUMNS))
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("maxFilesPerTrigger", self.files_per_batch)
            .options(**ANY_FILE_AGE)
        )
        if self.archive:
            reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", self.archive)
        rows = reader.csv(f"{self.landing}/{self.pattern}")
        return rows.select(
            *RAW_COLUMNS,
            F.col("_metadata.file_path").alias("batch_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        )

    def run(self, timeout_s: float | None = None) -> None:
        """Load every file landed since the last run, then stop."""
        query = (
            self.stream()
            .writeStream.foreachBatch(lambda df, batch_id: self.apply_batch(df, batch_id))
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()

