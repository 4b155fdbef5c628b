"""Every corpus job on odd rows, on an empty table, and beside columns of clashing names."""

import os
from collections import Counter

import pytest

from comptide.llm import (
    exact_dedup, jaccard_join, line_quality, packing, page_text, personal_data, pieces, quality_classifier, repeated_text,
    sharding,
)
from tests.llm.rows import odd_rows, table, with_clashing_columns

FOLDER = os.environ["TOKENIZER_DIR"]


def _labels(docs):
    return docs.sparkSession.createDataFrame([(6, 1, 0), (10, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int")


#: Jobs that return one row for each document.
PER_ROW = {
    "copies": exact_dedup.find_copies,
    "groups": jaccard_join.find_groups,
    "rules": lambda docs: line_quality.judge(docs, _labels(docs)),
    "classifier": quality_classifier.score,
    "personal data": personal_data.find_spans,
    "pieces": lambda docs: pieces.encode_texts(docs, os.path.join(FOLDER, "piece_bpe_32k.model")),
    "repeats": repeated_text.remove_repeats,
    "shards": lambda docs: sharding.place(docs, sharding.document_key(), ["doc_id"]),
    "redaction": personal_data.redact,
    "pages": lambda docs: page_text.extract(docs.selectExpr("doc_id AS page_id", "lang AS url", "text AS html"))
    .withColumnRenamed("page_id", "doc_id"),
}
#: Jobs that return some of the documents, with all their columns.
FILTERS = {
    "copies": exact_dedup.drop_copies,
    "groups": jaccard_join.keep_one,
    "rules": lambda docs: line_quality.keep_content(docs, _labels(docs)),
    "classifier": quality_classifier.keep_good,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_for_each_document(spark, name):
    docs = with_clashing_columns(table(spark, odd_rows()))
    found = Counter(r.doc_id for r in PER_ROW[name](docs).select("doc_id").collect())
    assert found == Counter(i for i, _ in odd_rows())


@pytest.mark.parametrize("name", PER_ROW)
def test_empty_table_gives_empty_result(spark, name):
    assert PER_ROW[name](table(spark, [(1, "x")]).where("doc_id = 2")).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_rows_as_they_were(spark, name):
    docs = with_clashing_columns(table(spark, odd_rows()))
    kept = FILTERS[name](docs)
    assert kept.schema == docs.schema
    assert not Counter(map(str, kept.collect())) - Counter(map(str, docs.collect()))
    assert FILTERS[name](docs.where("doc_id = 99")).collect() == []


def test_packing_handles_odd_rows(spark):
    vocabulary = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    docs = with_clashing_columns(table(spark, odd_rows()))
    placed = packing.pack(docs, vocabulary).select("doc_id", "start", "doc_tokens").collect()
    assert Counter(r.doc_id for r in placed if r.start == 0) == Counter(i for i, _ in odd_rows())
    assert packing.pack(docs.where("doc_id = 99"), vocabulary).collect() == []
