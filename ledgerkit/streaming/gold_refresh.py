"""Keep silver and gold current as version-log appends arrive.

State lives in tables, not in the streaming state store. Each batch of log
rows is one update of :class:`ledgerkit.plans.admissions.maintained_gold.MaintainedGold`,
which changes only the gold rows that the batch can change. A batch replayed
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.plans.admissions.maintained_gold import MaintainedGold
from ledgerkit.sources.csv import ANY_FILE_AGE


class GoldRefresh:
    """Silver and gold kept current from streamed version-log appends."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")
        self.gold = MaintainedGold(spark, f"{self.warehouse}/gold")

    def apply(self, kind: str, batch: DataFrame) -> None:
        """Take in one batch of ``applicant`` or ``institute`` log rows."""
        if not batch.isEmpty():
            self.gold.apply(**{f"{kind}s": batch})

    def run(self, kind: str, feed_dir: str, schema, files_per_batch: int | None = None) -> None:
        """Process every log file appended to ``feed_dir`` since the last run."""
        reader = self.spark.readStream.schema(schema).options(**ANY_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        query = (
            reader.parquet(feed_dir)
            .writeStream.foreachBatch(lambda df, _id: self.apply(kind, df))
            .option("checkpointLocation", f"{self.warehouse}/_checkpoints/{kind}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
