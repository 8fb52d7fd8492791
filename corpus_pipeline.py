"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and returns a DataFrame with the
same columns as ``docs``. Extra columns pass through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhound.llm.decontamination import decontaminate
from tallyhound.llm.line_chunks import remove_repeated_chunks
from tallyhound.llm.mixing import mix_sources
from tallyhound.llm.queries import MIX_SETTINGS, MIX_WEIGHTS, toxicity_model
from tallyhound.llm.simhash import drop_near_duplicates
from tallyhound.llm.spans import rebuild_documents
from tallyhound.llm.toxicity import drop_toxic
from tallyhound.session import build_session
from tallyhound.storage import releasing_scratch, new_scratch_path
from tallyhound.tables import load_table, save_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence. Rows are kept even if all their text is removed."""
    return rebuild_documents(remove_repeated_chunks(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Texts with no words share a cluster, as do duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item before or after line dedup. Null and empty texts never match."""
    benchmark_df, original_df = (
        load_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return decontaminate(docs, benchmark_df, original_df)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning each document zero to two times. Null counts as a separate source."""
    return mix_sources(docs, MIX_WEIGHTS, **MIX_SETTINGS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage writes Parquet to a subdirectory named after it, under ``output_dir`` or the shared scratch
    directory by default. The next stage reads that output.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_scratch():
            docs = save_table(stage(spark, docs, sf_dir), base_dir, name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a table of documents."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents, labels and benchmark, as Parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder in whose subfolders the stages' results go",
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)
