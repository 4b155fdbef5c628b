"""Per-key ranking, numbering and shares, shaped to survive skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptide.session import ensure_checkpoint_dir


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, all columns kept.

    Written as ``max_by`` over a struct so the aggregation is partial on the
    map side: a key holding a large share of rows is reduced before the
    shuffle instead of landing whole in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
                .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*_cols(order))).alias("_row")))
    return picked.select(*[F.col("_row")[c].alias(c) if c in rest else F.col(c) for c in df.columns])


def earliest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The row with the smallest ``order`` tuple per key (partial ``min_by``)."""
    cols = df.columns
    picked = (df.groupBy(*keys)
                .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*_cols(order))).alias("_row")))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def latest_with_ties(df: DataFrame, keys, order_col: str) -> DataFrame:
    """All rows whose ``order_col`` equals the greatest value of their key (the newest run, with ties).

    The per-key maximum is an aggregate joined back on the key, so a key
    holding many rows is reduced map-side rather than ranked in one task.
    """
    newest = df.groupBy(*keys).agg(F.max(order_col).alias("_newest"))
    return (df.join(newest, list(keys))
              .filter(F.col(order_col) == F.col("_newest"))
              .drop("_newest"))


def top_k(df: DataFrame, keys, order, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per key by ``order`` (list of Columns, e.g. desc()).

    ``row_number() <= k`` plans as a window group limit, which also trims
    each key to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def number_within(df: DataFrame, keys, order, offset=None, col: str = "seq") -> DataFrame:
    """Row number per group, plus an optional per-row offset column."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    n = F.row_number().over(w)
    if offset is not None:
        n = n + (F.col(offset) if isinstance(offset, str) else offset)
    return df.withColumn(col, n)


def dense_ids(df: DataFrame, order, start=0, id_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Dense ids ``start + 1, start + 2, ...`` in a total ``order``.

    A plain unpartitioned window would pull every row into one task.  Instead
    rows are range-partitioned on the order key and sorted within partitions,
    each row gets its position inside its partition, the result is
    checkpointed so counting and numbering see the same partitions, and the
    per-partition counts (one row per partition) are turned into offsets.
    ``order`` must be a unique key; ``start`` may be an int or a one-row
    DataFrame column value supplied as a Column of a broadcast scalar.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *_cols(order))
                 .sortWithinPartitions(*_cols(order))
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_local", F.monotonically_increasing_id()
                             - F.shiftleft(F.col("_part").cast("long"), 33)))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One offset row per partition: the broadcast is bounded by the partition count.
    return (ordered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                   .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local") + 1).cast("long"))
                   .drop("_part", "_local", "_offset"))


def share_of_total(df: DataFrame, keys, value: str, total_keys, share_col: str = "share") -> DataFrame:
    """``value`` divided by its sum over ``total_keys``, as a double.

    The totals are an aggregate joined back, rather than a window over
    ``total_keys``, so one large period never becomes one task.
    """
    totals = df.groupBy(*total_keys).agg(F.sum(value).alias("_total"))
    out = df.join(totals, list(total_keys), "left")
    share = F.when((F.col("_total").isNull()) | (F.col("_total") == 0), F.lit(None)).otherwise(
        F.col(value).cast("double") / F.col("_total").cast("double"))
    return out.withColumn(share_col, share.cast("double")).drop("_total")
