import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from mailquarry.llm import residues
from mailquarry.llm.hard_negatives import MiningConfig, mine_negatives
from mailquarry.llm.score_windows import WindowedTopN
from mailquarry.llm.tables import SCHEMAS, read_corpus
from tests.llm.corpus import add_conflicting_columns
from tests.support import final_plan, make_df, read_rows, rows
from tests.support import settings as session_settings


def reference_triples(
    records: list[tuple], anchors: set, config: MiningConfig
) -> list[tuple]:
    valid = {}
    for key, vector, label in records:
        if None not in (key, vector, label, *(vector or ())) and all(
            map(math.isfinite, vector)
        ):
            entry = label, [
                math.floor(config.scale * float(np.float32(x))) for x in vector
            ]
            valid[key] = min(entry, valid.get(key, entry))
    triples = []
    for anchor in anchors & valid.keys():
        label, query = valid[anchor]
        score = {
            k: sum(a * b for a, b in zip(query, vector))
            for k, (_, vector) in valid.items()
        }
        ranked = sorted(valid.keys() - {anchor}, key=lambda k: (-score[k], k))
        for positive in [k for k in ranked if valid[k][0] == label][: config.positives]:
            low, high = (
                config.min_percent * score[positive],
                config.max_percent * score[positive],
            )
            negatives = [
                k
                for k in ranked
                if valid[k][0] != label and low <= 100 * score[k] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], 1):
                triples.append(
                    (anchor, positive, rank, negative, score[positive], score[negative])
                )
    return sorted(triples)


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> list[list[int]]:
    return (
        residues.ResidueMatrix(vectors, residues.max_l2_norm(queries))
        .scores(queries)
        .tolist()
    )


@given(st.integers(0, 27), st.integers(0, 70), st.integers(0, 2**32))
@settings(max_examples=200, deadline=None, database=None)
def test_residue_dot_products_match_arbitrary_precision(bits, dim, seed):
    queries, vectors = np.random.default_rng(seed).integers(
        -(2**bits), 2**bits, (2, 6, dim)
    )
    assert (
        exact_scores(queries, vectors) == (queries.astype(object) @ vectors.T).tolist()
    )


def test_dot_products_are_exact_beyond_float32_precision():
    worst_case = np.full((1, 5001), 125)
    signed = np.vstack([worst_case, -worst_case])
    assert exact_scores(worst_case, signed) == [[5001 * 125**2, -5001 * 125**2]]
    assert (
        int((worst_case.astype(np.float32) @ worst_case.T.astype(np.float32))[0, 0])
        != 5001 * 125**2
    )


@pytest.mark.parametrize("primes", [1, 2, 3, 7])
def test_scores_preserve_sign_at_range_boundary(primes):
    boundary = math.prod(residues.PRIMES[:primes]) // 2
    for score in (boundary - 1, boundary, boundary + 1):
        assert exact_scores(np.array([[1], [-1]]), np.array([[score]])) == [
            [score],
            [-score],
        ]
    assert len(residues.select_primes(boundary * 0.99)) == primes


def test_raises_when_scores_may_overflow():
    with pytest.raises(OverflowError):
        exact_scores(np.array([[2**32]]), np.array([[2**31]]))


@given(st.integers(1, 6), st.integers(1, 9), st.integers(0, 2**32))
@settings(max_examples=200, deadline=None, database=None)
def test_windowed_top_n_is_independent_of_batching(n, n_batches, seed):
    rng = np.random.default_rng(seed)
    low, high = rng.integers(-4, 5, (2, 7))
    scores = rng.integers(-5, 6, (7, 40))
    ids = rng.permutation(40) - 20
    top_n = WindowedTopN(low, high, n)
    for columns in np.array_split(np.arange(40), n_batches):
        for window_slice in (slice(0, 3), slice(3, 7)):
            top_n.offer(window_slice, scores[window_slice][:, columns], ids[columns])
    expected = []
    for window, row in enumerate(scores):
        in_range = sorted(
            (-s, key) for s, key in zip(row, ids) if low[window] <= s <= high[window]
        )
        expected += [(window, key, -s) for s, key in in_range[:n]]
    assert list(zip(*top_n.found())) == expected


def test_large_stripes_with_duplicate_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(4).uniform(-1, 1, (9000, 4)).astype(np.float32)
    vectors[::3] = vectors[0]
    records = [(key, vector, key % 5) for key, vector in enumerate(vectors.tolist())]
    two_partition_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, two_partition_conf):
        mined = mine_negatives(
            make_df(spark, SCHEMAS["embeddings"], records), expr("vec_id < 9")
        )
        assert rows(mined) == reference_triples(records, set(range(9)), MiningConfig())


def test_stored_embeddings_match_brute_force(spark, small_archive):
    records = [tuple(row.values()) for row in read_rows(small_archive, "embeddings")]
    mined = mine_negatives(
        read_corpus(spark, small_archive, "embeddings"), expr("vec_id < 20")
    )
    expected = reference_triples(records, set(range(20)), MiningConfig())
    assert len(expected) == 20 * 5 * 10 and rows(mined) == expected
    assert [dtype for _, dtype in mined.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3


def test_ties_and_edge_cases_match_brute_force_with_small_tiles(spark, as_on_a_cluster):
    rng = random.Random(3)
    common = [1.0, 0.5, -0.5]
    records = [
        (
            key,
            common if key % 3 else rng.choices([-1, -0.001, 0, 0.5, 1], k=3),
            key % 4 // 2,
        )
        for key in range(-30, 120)
    ]
    invalid = [
        None,
        [1.0, None, 1.0],
        [math.nan, 1, 1],
        [math.inf, 1, 1],
        [-math.inf, 1, 1],
    ]
    records += [(200 + i, vector, 0) for i, vector in enumerate(invalid)]
    records += [(210, common, None), (None, common, 1), (211, [], 0), (212, [0.7], 1)]
    records += [(213, [1, 1, 1, 9000], 0), (214, [1, 1, 1, 4000], 1), (215, common, 7)]
    records += [(216, [1, 1, 1, 8000], 0), *records[:20], (0, [-1.0, -1.0, -1.0], 0)]
    anchors = {*range(-30, 120, 5), *range(200, 217)}
    config = MiningConfig(3, 4, block_components=80)
    df = add_conflicting_columns(
        make_df(spark, SCHEMAS["embeddings"], records), "vector", "is_anchor"
    )
    mined = mine_negatives(df, col("vec_id").isin(anchors), config)
    expected = reference_triples(records, anchors, config)
    assert {211, 213} <= {anchor for anchor, *_ in expected} and rows(mined) == expected
    plan = final_plan(mined)
    assert "Cartesian" not in plan and "Broadcast" not in plan
    assert "hashpartitioning(tile" not in plan


def test_supports_custom_column_names_and_string_labels(spark):
    records = [
        (1, [1.0], "cat"),
        (2, [1.0], "cat"),
        (3, [0.9], "dog"),
        (4, [0.91], "dog"),
    ]
    df = make_df(
        spark, "n INT, v ARRAY<DOUBLE>, kind STRING", records + [(5, [0.3], "cow")]
    )
    mined = mine_negatives(
        df, expr("n = 1"), MiningConfig(scale=100), key="n", vector="v", label="kind"
    )
    assert rows(mined) == [(1, 2, 1, 3, 10_000, 9000), (1, 2, 2, 5, 10_000, 3000)]


@pytest.mark.parametrize("records", [[], [(1, [1.0], 0)]], ids=["empty", "alone"])
def test_empty_or_single_row_input_returns_no_rows(spark, records):
    assert (
        rows(mine_negatives(make_df(spark, SCHEMAS["embeddings"], records), lit(True)))
        == []
    )
