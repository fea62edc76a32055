"""Small file-system helpers over the Hadoop FileSystem of the session.

Paths may be local (``file:``) or on shared storage; every operation goes
through the FileSystem API Spark itself uses.  Nothing here deletes or
overwrites: published state only ever grows by new, uniquely named files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of all data files under ``path``, without those whose name or folder starts with "_" or "."."""
    p, fs = _path(spark, path)
    files, found = fs.listFiles(p, True), []
    root = str(fs.getFileStatus(p).getPath().toString())
    while files.hasNext():
        name = str(files.next().getPath().toString())
        if not any(part[:1] in "_." for part in name.removeprefix(root).strip("/").split("/")):
            found.append(name)
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> bytes:
    """The first line of a file, without its end."""
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "ISO-8859-1"))
        return str(reader.readLine() or "").encode("latin-1")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file; fails if the file already exists."""
    p, fs = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Whole content of a small text file (read directly, without a Spark job)."""
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def signature(spark: SparkSession, path: str) -> str:
    """Digest of every file under ``path`` (name, length, modification time): new or changed files change it."""
    p, fs = _path(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode("utf-8")).hexdigest()
