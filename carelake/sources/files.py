"""Small helpers over the Hadoop file system, so every path may be any Hadoop URI."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_finished(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset whose write completed."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def has_content(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    if not fs.getFileStatus(p).isDirectory():
        return True
    return len(fs.listStatus(p)) > 0


def list_names(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(name, full path) of the entries of ``folder``, skipping hidden ones."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        out.append((name, st.getPath().toString()))
    return sorted(out)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a dataset that the calling job wrote itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
