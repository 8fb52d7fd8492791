"""Tests for joining lists of findings back to Parquet documents without shuffling unmatched texts."""

import random

import pytest

from tallyhound.llm.documents import join_list_findings, nest_documents
from tallyhound.session import session_settings
from tallyhound.tables import save_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, prose

EDGE_CASE_ROWS = [
    (None, "no id"),
    (1000, None),
    (1001, ""),
    (1010, "twice"),
    (1010, "twice"),
    (1020, "a"),
    (1020, "other"),
]
HAS_FINDINGS = "doc_id % 10 = 0 AND document.text IS DISTINCT FROM 'other'"


def corpus(size: int) -> list[tuple]:
    rng = random.Random(0)
    return [(doc_id, prose(rng, 300)) for doc_id in range(size)]


def make_findings(docs):
    return (
        nest_documents(docs)
        .filter(HAS_FINDINGS)
        .selectExpr("doc_id", "edition", "array(doc_id, 7L) AS found")
        .distinct()
    )


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "rows", [corpus(30) + EDGE_CASE_ROWS, []], ids=["odd", "empty"]
)
def test_findings_join_to_rows_with_matching_text(spark, tmp_path, rows, how):
    docs = save_table(documents(spark, rows), str(tmp_path), "documents")
    joined = join_list_findings(docs, make_findings(docs), how)
    expected = [
        (
            doc_id,
            text,
            "a.b",
            (
                doc_id
                if doc_id is not None and doc_id % 10 == 0 and text != "other"
                else None
            ),
        )
        for doc_id, text in rows
    ]
    expected = [row for row in expected if how == "left" or row[-1] is not None]
    assert_same_rows(
        joined.selectExpr("doc_id", "document.text", "document.`a.b`", "found[0]"),
        expected,
    )


def test_only_texts_with_findings_are_shuffled(spark, tmp_path):
    def count_shuffled_rows(plan) -> int:
        node_rows = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_rows + sum(
            count_shuffled_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    docs = save_table(documents(spark, corpus(200)), str(tmp_path), "documents")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_list_findings(docs, make_findings(docs))
        assert len(joined.collect()) == 200
    assert count_shuffled_rows(joined._jdf.queryExecution().executedPlan()) == 20 + 20


def test_partition_count_scales_with_findings(spark):
    docs = documents(spark, corpus(200))
    joined = join_list_findings(docs, make_findings(docs), "inner", entries_per_task=5)
    assert joined.rdd.getNumPartitions() == 20 * 3 // 5 and joined.count() == 20
