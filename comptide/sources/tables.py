"""Parquet table access with declared schemas and column pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptide.sources.schemas import SCHEMAS


class Tables:
    """Reads ``<base>/<name>.parquet`` with the declared schema.

    ``tables["txns"]`` returns the full table lazily; Catalyst prunes unused
    columns and pushes filters into the Parquet scan, so callers simply
    select and filter what they need.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._cache[name] = reader.parquet(self.path(name))
        return self._cache[name]

    def with_table(self, name: str, table: DataFrame) -> Tables:
        """The same tables with ``table`` in place of one of them; derived tables are kept."""
        other = Tables(self.spark, self.base)
        other._cache = self._cache | {name: table}
        return other

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from these tables, built once per ``Tables`` and reused.

        For small derived sets (such as numbered quota runs) that several
        steps of one job read; ``build`` takes this ``Tables``.
        """
        key = f"derived:{name}"
        if key not in self._cache:
            self._cache[key] = build(self)
        return self._cache[key]

    def scan(self, name: str, *columns: str) -> DataFrame:
        """Projected read of one table (``scan_table``)."""
        df = self[name]
        return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, path: str, columns=(), schema=None) -> DataFrame:
    """Full or projected read of a Parquet table at ``path``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df
