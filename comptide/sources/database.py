"""Relational database reads through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_database(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, partitions: int = 8,
                  properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or ``(query) alias`` in parallel partitions.

    With a numeric ``partition_column`` and its bounds, Spark issues one range
    query per partition so executors read in parallel; without one the read
    is a single query.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
                   .option("fetchsize", fetch_size))
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("partitioned reads need lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                        .option("upperBound", upper).option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
