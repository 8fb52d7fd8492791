"""End-to-end tests for the five pipeline stages, on the sample corpus and on edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from corpus_pipeline import STAGES, run
from tallyhound.tables import load_table, save_table
from tests.helpers import to_sorted_rows
from tests.llm.corpus import documents
from tests.llm.test_decontamination import brute_force_matches
from tests.llm.test_near_duplicates import near_duplicate_groups, plain_fingerprint
from tests.llm.test_repeated_text import (
    expected_rows,
    line_pairs,
    make_overlapping_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, larger_dir, tmp_path):
    source = load_table(spark, larger_dir, "documents")
    run(spark, larger_dir, str(tmp_path))
    outputs = [spark.read.parquet(str(tmp_path / name)) for name, _ in STAGES]
    assert all(df.dtypes == source.dtypes for df in outputs)
    non_toxic, trimmed, deduped, decontaminated, mixed = (
        to_sorted_rows(df.select("doc_id", "text")) for df in outputs
    )

    labels = to_sorted_rows(
        load_table(spark, larger_dir, "labels").select("doc_id", "toxic")
    )
    outcomes = Counter((toxic, doc_id in dict(non_toxic)) for doc_id, toxic in labels)
    assert (
        outcomes[1, True] < 0.1 * outcomes[1, False]
        and outcomes[0, False] < 0.01 * outcomes[0, True]
    )
    assert (
        trimmed
        == [
            (doc_id, text.decode())
            for doc_id, text in expected_rows(non_toxic, line_pairs)
        ]
        != non_toxic
    )
    groups = near_duplicate_groups([plain_fingerprint(text) for _, text in trimmed])
    assert (
        deduped
        == to_sorted_rows({min(trimmed[index] for index in group) for group in groups})
        != trimmed
    )
    items = to_sorted_rows(load_table(spark, larger_dir, "benchmark"))
    contaminated_ids = {
        match[0] for match in brute_force_matches(non_toxic + deduped, items)
    }
    assert (
        decontaminated
        == [row for row in deduped if row[0] not in contaminated_ids]
        != deduped
    )
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)


@pytest.mark.parametrize("rows", [make_overlapping_corpus(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_tables(spark, sample_dir, tmp_path, rows):
    docs = source = documents(spark, rows).withColumn(
        "source", expr("nullif(string(doc_id % 2), '0')")
    )
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sample_dir), str(tmp_path), name)
        assert docs.dtypes == source.dtypes and docs.isEmpty() == (not rows)
