"""Small document tables for the tests; every text is made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the jobs use for columns of their own.
CLASHING = ["key", "row", "kept", "recipe", "signature", "set_id", "text_key", "quality", "spans", "nth", "pattern",
            "n_words", "slot", "shard", "keep_id", "component_id", "ids", "stays", "place", "hash", "pos"]

SENTENCE = "Mina walked along the quiet harbour while the ferries came in and nobody seemed to mind the rain at all. "


def table(spark, rows):
    """Documents from (doc_id, text) pairs."""
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], SCHEMA).repartition(3)


def words(seed, n):
    """``n`` words that no other seed gives."""
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfglmprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(10**6)}" for _ in range(n)]


def odd_rows():
    """Nulls, empty and white texts, ties, repeated rows and ids, long texts and runs of one character."""
    long = " ".join(words(1, 30_000))
    return [(1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, "a"), (6, SENTENCE * 12), (6, SENTENCE * 12), (7, SENTENCE * 12),
            (7, "another text under the same number, " * 3), (None, None), (None, SENTENCE), (None, SENTENCE * 2), (8, long),
            (9, long + " end"), (10, "x" * 50_000), (11, "é😀 " * 500), (2**60, "\x00\x85  "), (-3, "A.\n" * 300)]


def with_clashing_columns(docs):
    return docs.withColumns({name: docs["doc_id"].cast("string") for name in CLASHING})
