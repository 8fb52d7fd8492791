"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ra",
    "si",
    "to",
    "vé",
    "wa",
    "zu",
    "bö",
    "da",
    "fe",
    "gi",
    "ho",
]
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "body",
        "component",
        "copies",
        "count",
        "document",
        "edition",
        "is_first",
        "kept",
        "label",
        "merit",
        "node",
    ),
    *("score", "size", "spans", "start", "_slot", "a.b"),
)


def prose(pick: random.Random, words: int) -> str:
    return " ".join(
        "".join(pick.choices(SYLLABLES, k=pick.randint(2, 4))) for _ in range(words)
    )


def random_lines(pick: random.Random, n_lines: int) -> list[str]:
    return [prose(pick, pick.randint(10, 16)) for _ in range(n_lines)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns),
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame, with extra columns to test for name collisions."""
    return with_clashing_columns(
        make_df(spark, list(rows), "doc_id bigint, text string").repartition(3)
    )


def flood_fill_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node ID."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def remove_spans(text: str | None, spans: Iterable) -> bytes:
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    return bytes(
        byte
        for offset, byte in enumerate((text or "").encode())
        if offset not in removed_offsets
    )
