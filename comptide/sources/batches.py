"""Tables whose batches are replaced one by one.

Each load writes its rows below ``rows`` as a version of its own, and then names the batches
that it replaced in ``loads``.  Readers take each batch from its newest load, so replacing one
costs a write of its size, the files of other loads stay as they are, and none is deleted.  A
load that fails leaves nothing that readers see, as its batches are named last.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def replace_batches(rows: DataFrame, batches: DataFrame, column: str, path: str) -> DataFrame:
    """Replace ``batches`` (one column, named ``column``) by ``rows``; returns the whole table.

    A batch without rows becomes empty.  ``rows`` must belong to these batches.
    """
    version = f"version={time.time_ns():020d}"
    rows.write.parquet(f"{path}/rows/{version}")
    batches.select(column).distinct().write.parquet(f"{path}/loads/{version}")
    return read_batches(rows, column, path)


def read_batches(like: DataFrame, column: str, path: str) -> DataFrame:
    """The newest load of every batch at ``path``, with the columns of ``like``."""
    spark = like.sparkSession
    kind = like.schema[column].dataType.simpleString()
    loads = spark.read.schema(f"`{column}` {kind}, version string").parquet(f"{path}/loads")
    newest = loads.groupBy(column).agg(F.max("version").alias("version"))
    stored = spark.read.schema(StructType([*like.schema, StructField("version", StringType())])).parquet(f"{path}/rows")
    return stored.join(newest, [column, "version"]).select(like.columns)
