"""Test near-match detection among survivors against a brute-force pairwise comparison."""

import random
import unicodedata

import pytest

from tallyhound.operators.near_matches import near_matches
from tallyhound.tables import BLOCK_COLUMNS
from tests.helpers import assert_same_rows, make_df


def brute_force_near_matches(records):
    def normalize(text):
        chars = unicodedata.normalize("NFC", text or "").replace(" ", "")
        return "".join(char.upper() if char.isascii() else char for char in chars)

    def fields_match(left, right, name):
        return normalize(left[name]) == normalize(right[name]) != ""

    for left in records:
        matches = []
        for right in records:
            mismatches = [
                name for name in BLOCK_COLUMNS if not fields_match(left, right, name)
            ]
            if (
                left is not right
                and fields_match(left, right, "postcode")
                and None in (left["chip"], right["chip"])
            ):
                matches += [
                    (len(mismatches), right["row_id"], [*mismatches, "none"][0])
                ] * (len(mismatches) <= 1)
        if matches:
            yield left["row_id"], len(matches), *min(matches)[1:]


@pytest.mark.usefixtures("either_route")
def test_near_matches_agree_with_brute_force(spark):
    # Synthetic test data.
    rng = random.Random(4)
    spellings = ["Zo\xe9", "zoe\u0301", " Z O\xe9", "ZO\xc9", "Rex", " ", None]
    records = [
        {name: rng.choice(spellings) for name in ("postcode", *BLOCK_COLUMNS)}
        | {"row_id": row_id, "chip": rng.choice([None, "", "007"])}
        for row_id in rng.sample(range(-50, 500), 250)
    ]
    expected = list(brute_force_near_matches(records))
    assert {row[3] for row in expected} == {"none", *BLOCK_COLUMNS}
    assert_same_rows(near_matches(make_df(spark, records, "raw_records")), expected)
