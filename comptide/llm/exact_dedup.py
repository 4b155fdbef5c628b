"""Exact duplicate documents, found by comparing content-defined chunk recipes.

Each text is cut where its own content says so: a chunk ends at the first
sentence end or line break after ``MIN_CHUNK`` characters, or after
``MAX_CHUNK`` characters when there is none.  Chunks are reduced to a 64-bit
hash and a SHA-256 digest inside the scan; a dictionary of distinct chunks
gives every digest its own number below its hash, so that two chunks share an
identifier only if their digests agree.  A document is then the ordered list
of its identifiers (its recipe), and documents are equal when their recipes
are.  Only hashes and identifiers are shuffled, never text.

Defined results: a null text counts as empty, and all empty texts are equal.
Of equal texts the row with the largest ``doc_id`` stays; a null ``doc_id``
loses to any other.  Rows repeated in ``doc_id`` and text are copies like any
others: one of them stays.  An empty table gives an empty result.  Columns
other than ``doc_id`` and ``text`` are ignored by ``find_copies`` and kept by
``drop_copies``, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_CHUNK = 512
MAX_CHUNK = 4096

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same
         AND row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _chunks(text):
    pattern = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK - 1}}}?[.!?\n]|.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """One row per distinct (doc_id, text): text_sha256, n_rows, recipe.

    ``recipe`` is the ordered list of verified chunk identifiers.
    """
    text = F.coalesce("text", F.lit(""))
    chunks = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                F.transform(_chunks(F.col("text")),
                            lambda c: F.struct(F.xxhash64(c).alias("hash"),
                                               F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"))
        .select("doc_id", "text_sha256", F.posexplode_outer("chunks").alias("pos", "chunk"))
        .select("doc_id", "text_sha256", "pos", "chunk.hash", "chunk.digest")
    )
    dictionary = (
        chunks.where(F.col("pos").isNotNull()).select("hash", "digest").distinct()
        .withColumn("variant", F.row_number().over(Window.partitionBy("hash").orderBy("digest")))
    )
    return (
        chunks.join(dictionary, ["hash", "digest"], "left")
        .groupBy("doc_id", "text_sha256")
        .agg(F.sum(F.when(F.coalesce("pos", F.lit(0)) == 0, 1)).alias("n_rows"),
             F.sort_array(F.collect_set(F.when(F.col("pos").isNotNull(), F.struct("pos", "hash", "variant"))))
             .alias("placed"))
        .select("doc_id", "text_sha256", "n_rows",
                F.transform("placed", lambda p: F.struct(p["hash"], p["variant"])).alias("recipe"))
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of ``docs``."""
    recipes = chunk_recipes(docs)
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size"))
    return (
        recipes.join(groups, "recipe")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    kept = find_copies(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("key"))
    rows = docs.select(F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).alias("key"),
                       F.struct(*docs.columns).alias("row"))
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(kept, "key", "left_semi").withColumn("nth", first).where("nth = 1").select("row.*")


def run_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which row of each group of equal documents stays."""
    return find_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
