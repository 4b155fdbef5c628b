"""Table changes expressed as the next state of an immutable table.

Parquet tables cannot be updated in place, so every change computes the
next version of the table as a DataFrame; the caller writes it out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    """Join condition where null keys match each other."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Union of several row sets by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def difference(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    """Rows of ``left`` whose ``cols`` tuple is absent from ``right``; nulls match nulls."""
    r = right.select(*cols).distinct()
    return left.join(r, null_safe_on(left, r, cols), "left_anti")


def update_where(df: DataFrame, cond: Column, values: dict) -> DataFrame:
    """Conditional column update: ``values`` where ``cond`` holds, old values elsewhere."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()})


def assert_unique(df: DataFrame, keys, what: str = "source") -> None:
    """Raise if any key occurs twice (a merge source must be keyed)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate {what} keys for {list(keys)}: {dup[0].asDict()}")


def merge_update(target: DataFrame, source: DataFrame, keys, values, check_unique: bool = True) -> DataFrame:
    """Matched-only merge: overwrite ``values`` of target rows whose key is in source.

    A match marker distinguishes a matched null (which overwrites) from no
    match (which keeps the old value).  Unmatched source rows are ignored and
    the target keeps its row count, duplicates included.
    """
    if check_unique:
        assert_unique(source, keys)
    src = source.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn("_matched", F.lit(True))
    joined = target.join(src, list(keys), "left")
    out = joined.withColumns({
        v: F.when(F.col("_matched"), F.col(f"_new_{v}")).otherwise(F.col(v)) for v in values})
    return out.select(*target.columns)


def upsert_by_key(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Delete target rows sharing a key with ``rows``, then insert ``rows``."""
    k = rows.select(*keys).distinct()
    kept = target.join(k, null_safe_on(target, k, keys), "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def insert_new(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Append only rows whose key the target lacks."""
    fresh = rows.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def replace_batch(target: DataFrame, rows: DataFrame, batch_col: str, batch_value) -> DataFrame:
    """Idempotent reload: drop the batch's rows, then insert the new ones."""
    kept = target.filter(~F.col(batch_col).eqNullSafe(F.lit(batch_value)))
    return kept.unionByName(rows.select(*target.columns))


def purge_cascade(parent: DataFrame, children: dict, key: str, expired: Column):
    """Drop expired parent rows and every child row pointing at one.

    Child rows whose key has no parent at all are kept.
    """
    gone = parent.filter(expired).select(key).distinct()
    kept_parent = parent.filter(~expired | expired.isNull())
    kept_children = {name: child.join(gone, key, "left_anti") for name, child in children.items()}
    return kept_parent, kept_children
