"""Intermediate tables in the shared folder, and columns computed from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerkit.session import run_dir

#: Texts that are Python objects at a time; Spark's own batches are larger.
SLICE = 1_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Cuts the lineage: later steps read the files, which outlive any executor.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_text_columns(df: DataFrame, text_col: str, fields: str, compute: Callable[[list], dict], keep_text: bool = False) -> DataFrame:
    """``df`` with columns computed from a text column, whole texts at a time, in place of that column (or beside it).

    ``compute`` gets the texts of a batch (None for null) and returns the
    columns named in ``fields``; they replace columns of the same names. All
    other columns pass through untouched.
    """
    made = StructType.fromDDL(fields)
    replaced = {c.lower() for c in made.names}
    others = [c for c in df.columns if (keep_text or c != text_col) and c.lower() not in replaced]
    kinds = {f.name: to_arrow_type(f.dataType) for f in made}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, SLICE) for whole in batches for i in range(0, max(1, whole.num_rows), SLICE)):
            found = compute(batch.column(text_col).to_pylist())
            arrays = [batch.column(c) for c in others] + [pa.array(found[k], t) for k, t in kinds.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*others, *kinds])
            pa.default_memory_pool().release_unused()

    needed = dict.fromkeys([*others, text_col])
    return df.select(*needed).mapInArrow(run, StructType([df.schema[c] for c in others] + made.fields))
