"""Exported entity files (JSON) read with a fixed schema and flattened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructField, StructType

from comptide.sources.sinks import JSON_TIME_OPTIONS

# A deposit entity as exported by the compensation application: the amount
# nests its value with a unit, the position and period are referenced by name.
DEPOSIT_ENTITY = StructType([
    StructField("name", StringType()),
    StructField("value", StructType([
        StructField("value", DecimalType(25, 10)),
        StructField("unitType", StructType([StructField("name", StringType())])),
    ])),
    StructField("position", StructType([StructField("displayName", StringType())])),
    StructField("period", StructType([StructField("name", StringType())])),
])

DEPOSIT_EXPORT = StructType([StructField("d", StructType([StructField("results", ArrayType(DEPOSIT_ENTITY))]))])


def read_entity_json(spark: SparkSession, path: str, schema: StructType = DEPOSIT_EXPORT,
                     entity_list: str = "d.results") -> DataFrame:
    """One row per entity of the exported lists, as a struct column ``entity``."""
    docs = spark.read.schema(schema).options(**JSON_TIME_OPTIONS).json(path)
    return docs.select(F.explode(F.col(entity_list)).alias("entity"))


def flatten_deposits(entities: DataFrame) -> DataFrame:
    """Deposit name, amount, unit, position and period of each entity."""
    e = F.col("entity")
    return entities.select(e["name"].alias("name"), e["value"]["value"].alias("amount"),
                           e["value"]["unitType"]["name"].alias("unit"),
                           e["position"]["displayName"].alias("position"),
                           e["period"]["name"].alias("period"))


def read_deposit_export(spark: SparkSession, path: str) -> DataFrame:
    return flatten_deposits(read_entity_json(spark, path))
