"""Replicate append-only OLTP tables by high-water mark.

The source only ever inserts, with an increasing ``row_id``. Each run copies
the rows above the largest ``row_id`` already copied (all rows when the copy
is empty) and commits them as one append, recording the new high-water mark
with the commit. A rerun with no new rows appends nothing.

This relies on rows becoming visible in ``row_id`` order, which holds with
one sequential writer; a row committed late with a lower id would be missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.sources.csv import ANY_FILE_AGE
from ledgerkit.sources.tables import AppendTable


def replicate_appends(source: DataFrame, replica: AppendTable, seq: str = "row_id") -> int:
    """Copy source rows above the replica's high-water mark; returns rows copied."""
    mark = replica.high_water()
    fresh = source if mark is None else source.where(F.col(seq) > F.lit(int(mark)))
    fresh = fresh.persist()
    try:
        top = fresh.agg(F.count(F.lit(1)).alias("n"), F.max(seq).alias("hi")).first()
        if top["n"] == 0:
            return 0
        replica.append(fresh.repartitionByRange(seq).sortWithinPartitions(seq), high_water=str(top["hi"]))
        return int(top["n"])
    finally:
        fresh.unpersist()


def replicate_stream(spark: SparkSession, feed_dir: str, schema, replica: AppendTable, checkpoint: str,
                     seq: str = "row_id") -> None:
    """Replicate a folder of appended log files as a stream (each batch filtered by high-water)."""
    stream = spark.readStream.schema(schema).options(**ANY_FILE_AGE).parquet(feed_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: replicate_appends(df, replica, seq))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
