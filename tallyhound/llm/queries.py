"""Queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhound.llm.conversations import (
    repair_conversations,
    build_repair_report,
    build_repaired_turns,
)
from tallyhound.llm.decontamination import build_contamination_report
from tallyhound.llm.embedding_dedup import group_similar_embeddings
from tallyhound.llm.hard_negatives import mine_hard_negatives
from tallyhound.llm.line_chunks import remove_repeated_chunks
from tallyhound.llm.mixing import plan_mix
from tallyhound.llm.packing import (
    BestFitConfig,
    pack_documents,
    build_packing_report,
    place_pieces,
)
from tallyhound.llm.quality import fit_quality, grade_documents
from tallyhound.llm.simhash import group_by_simhash
from tallyhound.llm.suffix_dedup import remove_repeated_substrings
from tallyhound.llm.tokens import tokenize_into_pieces
from tallyhound.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyhound.llm.training import IS_HELD_OUT_SQL
from tallyhound.llm.unit_dedup import remove_repeated_units
from tallyhound.llm.web_archives import archive_pages, read_archived_pages
from tallyhound.storage import new_scratch_path
from tallyhound.tables import load_table

# Source weights cycle through 3, 1 and 2. The budget is 1.5 times the corpus size, with at most two epochs per source.
MIX_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = {"budget": 1.5, "max_epochs": 2}

_SEQUENCE = BestFitConfig(tokens=2048)
_END_ID = 0

# Combine both labels into one grade: 0 is low quality, 1 is well written but toxic, 2 is well written and non-toxic.
_GRADE_OF_LABELS = "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END"
_WELL_WRITTEN = 1

_CUT_SIZES = (
    "doc_id",
    "n_removed + length(kept) AS n_bytes",
    "n_removed",
    "bigint(size(spans)) AS n_spans",
)
_KEPT_TEXT = "if(n_removed = 0, string(document.text), string(kept)) AS text"


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT_SQL}")


def _resolve_tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the 20% holdout set."""
    return fit_toxicity(
        load_table(spark, data_dir, "documents"), _load_training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    scores = score_toxicity(
        load_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id", f"{IS_HELD_OUT_SQL} AS held_out", "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, using revisit records for duplicate payloads, and read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(load_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being well written, and whether it passes the filter."""
    documents = load_table(spark, data_dir, "documents")
    ratings = _load_training_labels(spark, data_dir).selectExpr(
        "doc_id", f"{_GRADE_OF_LABELS} AS grade"
    )
    return grade_documents(documents, fit_quality(documents, ratings), _WELL_WRITTEN)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at a 0.95 cosine threshold, its cluster, and whether it is the representative."""
    return group_similar_embeddings(load_table(spark, data_dir, "embeddings"), 0.95)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    clusters = group_by_simhash(load_table(spark, data_dir, "documents"))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, returning each document's remaining text and removed spans."""
    deduplicated = remove_repeated_chunks(load_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(*_CUT_SIZES, "spans", _KEPT_TEXT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(
        load_table(spark, data_dir, "documents"), MIX_WEIGHTS, **MIX_SETTINGS
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    return build_contamination_report(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the remainder."""
    deduplicated = remove_repeated_substrings(load_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(*_CUT_SIZES, "sha2(kept, 256) AS kept_sha256")


def repeated_unit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, returning the remaining text and removed spans."""
    deduplicated = remove_repeated_units(load_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(*_CUT_SIZES, "spans", _KEPT_TEXT)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum of its token ids."""
    documents = load_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        documents,
        _resolve_tokenizer_path(tokenizer_dir),
        _SEQUENCE.longest_piece,
        _END_ID,
    )
    return place_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), _SEQUENCE
    )


def packing_efficiency(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the utilisation of the packed sequences and a lower bound on the number required."""
    return build_packing_report(
        packed_pieces(spark, data_dir, tokenizer_dir), _SEQUENCE
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed training sequences with their token ids and document boundaries."""
    return pack_documents(
        load_table(spark, data_dir, "documents"),
        _resolve_tokenizer_path(tokenizer_dir),
        _END_ID,
        _SEQUENCE,
    )


def training_triples(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives from all rows for anchors whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        load_table(spark, data_dir, "embeddings"), col("vec_id") % anchor_every == 0
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation after its minimum-cost repair, with the same columns as the input."""
    return build_repaired_turns(
        repair_conversations(load_table(spark, data_dir, "conversations"))
    )


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors, along with the edits and cost of its repair."""
    return build_repair_report(
        repair_conversations(load_table(spark, data_dir, "conversations"))
    )
