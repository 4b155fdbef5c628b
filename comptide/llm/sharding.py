"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is a prime: an offset and a step, both hashed from the shard's name.  The
shards take turns, each claiming its first free slot, until the table is full.
All shards then own nearly the same number of slots, and when a shard leaves,
few slots change hands besides its own.  A row's slot is its key's hash modulo
the table size; the table (``TABLE_SIZE`` rows, whatever the data) is
broadcast, so placing a row takes one look-up and no shuffle.

Defined results: a document with a null ``doc_id`` is placed by its text, and
one without either by the hash of an empty text.  Equal keys share a shard.
An empty table gives an empty result.  ``place`` adds the columns ``slot`` and
``shard`` to those asked for, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{n:03d}" for n in range(256))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it; ``size`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) < size:
        raise ValueError("shard names must be distinct and fewer than the slots")
    if any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError(f"table size {size} is not a prime")
    at = [xxhash.xxh64_intdigest(name, seed=1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    table, free = [-1] * size, size
    for shard in cycle(range(len(shards))):
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        table[at[shard]] = shard
        free -= 1
        if not free:
            return table
    raise AssertionError("unreachable")


def lookup_table(spark: SparkSession, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    owners = ",".join(map(str, fill_table(shards, size)))
    names = F.array(*map(F.lit, shards))
    return (
        spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
        .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    )


def place(docs: DataFrame, key: Column, columns: Sequence[str], shards: Sequence[str] = SHARDS,
          size: int = TABLE_SIZE) -> DataFrame:
    """``columns`` of every row of ``docs`` with its ``slot`` and ``shard``; ``key`` is a 64-bit hash."""
    table = lookup_table(docs.sparkSession, shards, size)
    rows = docs.select(F.struct(*columns).alias("row"), F.pmod(key, F.lit(size)).cast("int").alias("slot"))
    return rows.join(F.broadcast(table), "slot").select("row.*", "slot", "shard")


def document_key() -> Column:
    """Hash of ``doc_id``, or of the text where the id is null."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(
        F.xxhash64(F.coalesce("text", F.lit(""))))


def write_shards(docs: DataFrame, path: str, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> None:
    """Write ``docs`` to ``path`` (which must not exist), one folder ``shard=<name>`` per shard."""
    placed = place(docs, document_key(), docs.columns, shards, size)
    placed.repartition("shard").drop("slot").write.partitionBy("shard").parquet(path)


def run_shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slot and shard of every document."""
    return place(spark.read.parquet(f"{sf_dir}/documents.parquet"), document_key(), ["doc_id"])
