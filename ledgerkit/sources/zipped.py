"""Read CSV members straight out of ZIP archives, without unpacking to disk.

Archives can be far larger than memory, so they are never loaded whole (the
``binaryFile`` source would). Instead:

1. one task per archive opens it with a seekable stream and lists its
   members, skipping directory entries and anything under a ``done/`` folder;
2. the member list is spread so each task reads few members; a task opens
   the archive, streams one member through Arrow's CSV reader and yields
   typed Arrow record batches (``mapInArrow``), so rows never pass through
   Python one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEMBER_SCHEMA = "archive string, member string, size bigint"


def _open(uri: str):
    from pyarrow import fs as pafs

    filesystem, path = pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri)
    return filesystem.open_input_file(path)


def _skipped(name: str) -> bool:
    parts = name.split("/")
    return name.endswith("/") or "done" in parts[:-1]


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zipfile

    for batch in batches:
        archives, members, sizes = [], [], []
        for uri in batch.column("archive").to_pylist():
            with _open(uri) as raw, zipfile.ZipFile(raw) as zf:
                for info in zf.infolist():
                    if info.is_dir() or _skipped(info.filename):
                        continue
                    archives.append(uri)
                    members.append(info.filename)
                    sizes.append(info.file_size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(archives, pa.string()), pa.array(members, pa.string()), pa.array(sizes, pa.int64())],
            names=["archive", "member", "size"],
        )


def zip_members(spark: SparkSession, archives: Sequence[str]) -> DataFrame:
    """(archive, member, size) of every readable member of the archives."""
    paths = spark.createDataFrame([(a,) for a in archives], "archive string")
    return paths.repartition(max(1, len(archives))).mapInArrow(_list_members, MEMBER_SCHEMA)


def _member_reader(schema: StructType, header: bool):
    arrow_schema = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zipfile

        from pyarrow import csv as pacsv

        read_opts = pacsv.ReadOptions(column_names=arrow_schema.names, skip_rows=1 if header else 0)
        parse_opts = pacsv.ParseOptions(delimiter=",", quote_char='"', double_quote=True, newlines_in_values=True)
        convert_opts = pacsv.ConvertOptions(
            column_types={f.name: f.type for f in arrow_schema},
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=True,
        )
        for batch in batches:
            for uri, member in zip(batch.column("archive").to_pylist(), batch.column("member").to_pylist()):
                with _open(uri) as raw, zipfile.ZipFile(raw) as zf, zf.open(member) as stream:
                    reader = pacsv.open_csv(stream, read_options=read_opts, parse_options=parse_opts,
                                            convert_options=convert_opts)
                    for rb in reader:
                        yield rb.cast(arrow_schema) if rb.schema != arrow_schema else rb

    return read


def zip_scan(spark: SparkSession, archives: Sequence[str], schema: StructType | str,
             header: bool = False) -> DataFrame:
    """Rows of every CSV member of the archives, read by position with ``schema``.

    Empty fields read as NULL. A value that does not fit its column fails
    the job.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    members = zip_members(spark, archives)
    n = members.count()
    if n == 0:
        return spark.createDataFrame([], schema)
    spread = members.repartition(n, "archive", "member")
    return spread.mapInArrow(_member_reader(schema, header), schema)
