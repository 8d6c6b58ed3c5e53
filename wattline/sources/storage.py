"""Folders and small JSON files in any storage that Spark reaches."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Hadoop's file system and path object for a path."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    system, target = locate(spark, path)
    return bool(system.exists(target))


def names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if there is no such folder."""
    system, target = locate(spark, path)
    return [f.getPath().getName() for f in system.listStatus(target)] if system.exists(target) else []


def size(spark: SparkSession, path: str) -> int:
    """The bytes of all files in a folder."""
    system, target = locate(spark, path)
    return system.getContentSummary(target).getLength()


def read_json(spark: SparkSession, path: str) -> dict:
    system, target = locate(spark, path)
    stream = system.open(target)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new file in one step; fails if there is one already."""
    system, target = locate(spark, path)
    _, draft = locate(spark, f"{path}.{uuid.uuid4().hex}")
    out = system.create(draft, False)
    try:
        out.write(bytearray(json.dumps(content).encode()))
    finally:
        out.close()
    if system.exists(target) or not system.rename(draft, target):
        raise RuntimeError(f"{path} was published by another writer")
