"""Find likely duplicates missed by exact matching, without enumerating candidate pairs.

Each record is assigned to one group per combination of three of its four blocking columns, and one for all four. Match
counts are derived from group sizes by inclusion-exclusion, and the best match from each group's lowest row IDs. A
postcode with millions of similar records therefore costs no more than the same number of records elsewhere. Groups
never span postcodes, so records in a non-skewed postcode are shuffled once and then grouped within their partition.
"""

from __future__ import annotations

import string
import unicodedata
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    translate,
)

from tallyhound.operators.joins import GroupedRows, partition_groups, lookup_join
from tallyhound.storage import checkpoint
from tallyhound.tables import BLOCK_COLUMNS, require_columns

_GROUP_KEYS = ("postcode", "differs_in", "agreed")
_GROUP_AGGREGATES = {
    "size": "count(*)",
    "n_chipless": "count_if(is_chipless)",
    "first_id": "min(row_id)",
    "first_chipless": "min(if(is_chipless, row_id, NULL))",
}
_HAS_MATCHES = "size > 1 AND n_chipless > 0"


def normalize_text(column_name: str) -> Column:
    """Normalize text to Unicode NFC, remove spaces and uppercase ASCII letters. Empty results become null."""

    @arrow_udf("string")
    def normalize_nfc(texts: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
        normalized_texts = [
            unicodedata.normalize("NFC", text)
            for text in texts.filter(is_non_ascii).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, is_non_ascii, pa.array(normalized_texts, texts.type)
        )

    text = normalize_nfc(make_valid_utf8(col(column_name).cast("string")))
    return nullif(
        translate(text, f"{string.ascii_lowercase} ", string.ascii_uppercase), lit("")
    )


def near_matches(records_df: DataFrame) -> DataFrame:
    """Return ``(row_id, n_matches, best_match, differs_in)`` for each record that has a near match.

    Two records are near matches if, after ``normalize_text``, they have the same non-null postcode, agree on at least
    three non-null blocking columns, and at most one has a chip. The best match agrees on the most columns, with ties
    broken by lowest ``row_id``. ``differs_in`` is the column on which the best match does not agree, or 'none'.
    """
    require_columns(
        records_df, ["row_id", "chip", "postcode", *BLOCK_COLUMNS], "the records"
    )
    normalized_columns = [
        normalize_text(name).alias(name) for name in ("postcode", *BLOCK_COLUMNS)
    ]
    normalized_df = checkpoint(
        records_df.select(
            "row_id", isnull("chip").alias("is_chipless"), *normalized_columns
        )
    )
    subsets = partition_groups(
        normalized_df.filter("postcode IS NOT NULL"), ["postcode"]
    )
    members_df = reduce(DataFrame.unionByName, map(_get_group_members, subsets))

    # A match on all four columns appears in all five groups, so weight the groups to count it only once.
    weighted_count = f"if(differs_in = 'none', {1 - len(BLOCK_COLUMNS)}, 1) * if(is_chipless, size - 1, n_chipless)"
    forward_match = f"row_id, {weighted_count}, if(is_chipless, nullif(first_id, row_id), first_chipless)"
    # A group's lowest-ID record cannot match itself, so emit the other members as its candidates.
    reverse_match = (
        "if(first_id = first_chipless, nullif(first_id, row_id), NULL), 0L, row_id"
    )
    candidates_df = members_df.selectExpr(
        "differs_in",
        f"stack(2, {forward_match}, {reverse_match}) AS (record, n, other)",
    )
    best_match = "min(struct(differs_in != 'none', other, differs_in)) FILTER (WHERE other IS NOT NULL) AS best"
    matches_df = (
        candidates_df.filter("record IS NOT NULL")
        .groupBy("record")
        .agg(F.sum("n").alias("n_matches"), F.expr(best_match))
    )
    return matches_df.selectExpr(
        "record AS row_id", "n_matches", "best.other AS best_match", "best.differs_in"
    )


def _get_group_members(share: GroupedRows) -> DataFrame:
    """Return one row per record and group, with the group's aggregates, for groups that contain a match."""
    blocking_keys = ", ".join(
        f"struct('{excluded}' AS differs_in, array({', '.join(c for c in BLOCK_COLUMNS if c != excluded)}) AS agreed)"
        for excluded in ("none", *BLOCK_COLUMNS)
    )
    members_df = share.rows.selectExpr(
        "row_id", "is_chipless", "postcode", f"inline(array({blocking_keys}))"
    )
    members_df = members_df.filter("size(array_compact(agreed)) = size(agreed)")
    if share.tasks:
        window_spec = f"PARTITION BY {', '.join(_GROUP_KEYS)}"
        window_exprs = [
            f"{expr} OVER ({window_spec}) AS {name}"
            for name, expr in _GROUP_AGGREGATES.items()
        ]
        return members_df.selectExpr("*", *window_exprs).filter(_HAS_MATCHES)
    groups_df = members_df.groupBy(*_GROUP_KEYS).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _GROUP_AGGREGATES.items())
    )
    return lookup_join(
        members_df, groups_df.filter(_HAS_MATCHES), _GROUP_KEYS, spread_by=["row_id"]
    )
