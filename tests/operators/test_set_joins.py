"""Test that the filtered set joins return the same pairs as brute-force comparison."""

from fractions import Fraction
from itertools import combinations, islice
from random import Random

import pytest
from pyspark.sql import functions as F

from reelcare.operators import tiles
from tests.support import make_df

CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


def random_sets() -> dict[int, set[int]]:
    """Generate sets that all share one token, including a set of all tokens and exact and near duplicates."""
    rng = Random(3)
    sets = {
        key: {
            0,
            *(int(400 * rng.random() ** 3) for _ in range(rng.choice([2, 6, 40, 150]))),
        }
        for key in range(50)
    }
    for key in range(50, 90):
        sets[key] = {
            token for token in sets[key % 25] if rng.random() < rng.choice([0.7, 1])
        } | {0}
    sets |= {key: set(max(sets.values(), key=len)) for key in range(100, 112)}
    return {**sets, -1: set(range(400)), 2**62: set(sets[0])}


SETS = random_sets()
PAIRS = [
    (
        a,
        b,
        len(SETS[a] & SETS[b]),
        Fraction(len(SETS[a] & SETS[b]), len(SETS[a] | SETS[b])),
    )
    for a, b in combinations(sorted(SETS), 2)
]


@pytest.fixture
def members(monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 16)
    return make_df(
        "set_id bigint, token bigint",
        [(key, token) for key, tokens in SETS.items() for token in tokens],
    )


def reference_nearest_neighbours(sets, n, min_overlap):
    for set_id, tokens in sets.items():
        candidates = (
            (other_id, len(tokens & other_tokens), len(other_tokens))
            for other_id, other_tokens in sets.items()
            if other_id != set_id
        )
        ranked = sorted(
            (-overlap / (len(tokens) + size - overlap), other_id, overlap)
            for other_id, overlap, size in candidates
        )
        eligible = (pair for pair in ranked if pair[2] >= min_overlap)
        for row_no, (negated_jaccard, other_id, overlap) in enumerate(
            islice(eligible, n), 1
        ):
            yield set_id, row_no, other_id, overlap, -negated_jaccard


def test_tiled_join_distributes_hot_key_and_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 40)
    df = spark.range(200).withColumn("key", F.lit("hot"))
    joined_df = tiles.tiled_join(df, df, ["key"], F.expr("a.id < b.id"))
    pairs_pdf = joined_df.selectExpr(
        "a.id AS a", "b.id AS b", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(zip(pairs_pdf["a"], pairs_pdf["b"])) == list(
        combinations(range(200), 2)
    )
    assert pairs_pdf["task"].value_counts(normalize=True).max() < 0.3
