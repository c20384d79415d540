"""What a stored table remembers between loads, in a small file that is replaced in one step.

The file lies in the table's folder. Its name begins with an underscore, so Spark
does not read it as data.
"""

from __future__ import annotations

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

STATE = "_state.json"


def _files(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject, JavaObject]:
    """Hadoop's classes, the session's file settings, and the file system that holds ``path``."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop, conf, hadoop.Path(path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    hadoop, _, files = _files(spark, path)
    return files.exists(hadoop.Path(path))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller has made itself."""
    hadoop, _, files = _files(spark, path)
    files.delete(hadoop.Path(path), True)


def read_state(spark: SparkSession, table: str) -> dict:
    """The state last saved with the table, empty if there is none."""
    hadoop, _, files = _files(spark, table)
    path = hadoop.Path(table, STATE)
    if not files.exists(path):
        return {}
    stream = files.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def save_state(spark: SparkSession, table: str, state: dict) -> None:
    """Replace the table's state; after a crash, either the old state or the new one is there."""
    hadoop, conf, files = _files(spark, table)
    written = hadoop.Path(table, f"_{uuid.uuid4().hex}.json")
    stream = files.create(written)
    stream.write(bytearray(json.dumps(state).encode()))
    stream.close()
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    context.rename(files.makeQualified(written), files.makeQualified(hadoop.Path(table, STATE)), replace)
