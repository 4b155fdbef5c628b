"""Writing a result and reading it back, to cut lineage on shared storage."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def write_and_read(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new ``path`` and return the table as stored.

    The path must not exist yet: jobs write below fresh folders and never
    replace data they did not create.
    """
    df.write.mode(mode).format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_version(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it as stored.

    A job that runs again thus replaces what readers see, and no file is deleted: each
    version has a folder of its own, named by its time.
    """
    target = f"{path}/version={time.time_ns():020d}"
    df.write.format(fmt).options(**options).save(target)
    return df.sparkSession.read.schema(df.schema).format(fmt).options(**options).load(target)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version at ``path``; None if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    found = [s.getPath().toString() for s in files.listStatus(folder) if s.getPath().getName().startswith("version=")]
    done = [f for f in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]
    return max(done, default=None)


def materialize(df: DataFrame, path: str, append: bool = False, partition_by=()) -> None:
    """Create a table from a query (the path must be new), or append to it."""
    w = df.write.mode("append" if append else "errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# Timestamps keep microseconds in JSON so a written record reads back exactly.
JSON_TIME_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row as the newest version of the export at ``path``."""
    return write_version(df, path, "json", **JSON_TIME_OPTIONS)
