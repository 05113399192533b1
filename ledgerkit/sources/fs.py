"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any path scheme Spark is configured for (local, HDFS, object
stores) and only touch metadata: listing, existence, markers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (with its scheme)."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, bytes and last change of every file under ``path``: any new, removed or rewritten file shows."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((str(f.getPath()), f.getLen(), f.getModificationTime()))
    return sorted(found)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it already exists."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwrites)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def put_in_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file to ``target`` in one step, in place of the file that has this name."""
    fs, p = _fs(spark, source)
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    how = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    how[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(p), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target)), how)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (e.g. a failed attempt)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
