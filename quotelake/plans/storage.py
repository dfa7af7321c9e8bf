"""Small file-system helpers over Hadoop's FileSystem (local disk, HDFS or object stores).

Nothing here deletes or overwrites: published state moves forward by adding
new, numbered pointer files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    jio = spark.sparkContext._jvm.java.io
    stream = fs.open(p)
    try:
        return jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a one-line file; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def signature(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of every file of a table, nested ones included.

    A file that replaces another of the same size in a partition's folder changes
    it, also in stores that keep no modification time for folders.
    """
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        st = files.next()
        found.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(found))
