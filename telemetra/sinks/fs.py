"""Small file-system helpers that go through Hadoop's FileSystem, so any cluster store works."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj) -> None:
    """Write a JSON file that other readers see whole or not at all, unless the file exists already."""
    text = json.dumps(obj, sort_keys=True)
    if exists(spark, path):
        write_text(spark, path, text)
        return
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, draft, text)
    rename(spark, draft, path)


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]


def delete_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    if not fs.rename(p, q):
        raise IOError(f"could not move {src} to {dst}")


def try_rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a file; False if the store refuses, as it does when the target exists."""
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, _fs(spark, dst)[1]))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
