import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from mailquarry.llm import quality_classifier, queries
from mailquarry.llm.quality_classifier import (
    SparseFeatures,
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    documents,
    random_words,
    add_conflicting_columns,
    collect_without_conflicting_columns,
)
from tests.support import make_df, read_rows, rows


def labels(spark, pairs):
    return make_df(spark, "doc_id LONG, quality INT", list(pairs))


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents and labels: odd IDs are good plain text, even IDs are uppercase with "!!"."""
    texts = [
        (
            random_words(i, 40)
            if i % 2
            else [f"{w.upper()}!!" for w in random_words(i, 40)]
        )
        for i in range(60)
    ]
    return documents(spark, *texts), labels(spark, ((i, i % 2) for i in range(60)))


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, metadata=["n_chars", "lang"])


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, (4, 10))
    values = rng.random(7)
    indices = np.array([0, 3, 4, 9, 2, 1, 3])
    offsets = np.array([0, 4, 5, 7])
    scores, _ = quality_classifier.predict(
        parameters, SparseFeatures(indices, values, offsets)
    )
    for score, start, end in zip(scores, offsets, offsets[1:]):
        terms = [parameters[:, indices[i]] * values[i] for i in range(start, end)]
        margin = sum(t[0] for t in terms) + sum(
            a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2)
        )
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_accuracy(spark, large_archive):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, large_archive).collect()
    }
    assert len(scored) == len(read_rows(large_archive, "documents"))
    for doc_id, held_out, score, predicted in scored.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    held_out_labels = [
        row
        for row in read_rows(large_archive, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out_labels
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 50


def test_learns_interaction_between_word_and_metadata(spark):
    """Neither the word nor the source is predictive alone, so a linear model cannot fit the labels."""
    records = [
        {"text": word, "source": source} for word in ("odds", "news") for source in "ab"
    ] * 8
    targets = [0, 1, 1, 0] * 8
    docs = documents(spark, *records)
    fitted_model = fit_quality_model(
        docs, labels(spark, enumerate(targets)), metadata=["source"]
    )
    scores = rows(score_quality(docs, fitted_model).select("doc_id", "score"))
    assert [round(score) for _, score in scores] == targets


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    words_with_junk_suffix = random_words(1, 10_000) + ["JUNK!!"] * 400_000
    docs = documents(
        spark,
        random_words(99, 40),
        words_with_junk_suffix,
        None,
        "",
        {"doc_id": None, "text": ""},
    )
    scored = collect_without_conflicting_columns(
        score_quality(add_conflicting_columns(docs, "score"), model)
    )
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert scores[0] > 0.9 and scores[1] < 0.3
    assert 0 < scores[2] == scores[3] == scores[None] < 1
    assert rows(score_quality(documents(spark), model)) == []


def test_duplicates_nulls_and_partitioning_do_not_change_model(spark, examples, model):
    docs, labels_df = examples
    invalid_labels_df = labels(spark, [(None, 1), (3, None), (777, 0)])
    refitted_model = fit_quality_model(
        add_conflicting_columns(
            docs.union(docs.where("doc_id < 9")).repartition(5), "quality"
        ),
        labels_df.union(labels_df).union(invalid_labels_df),
        metadata=model.metadata,
    )
    np.testing.assert_array_equal(refitted_model.parameters, model.parameters)


def test_training_respects_max_examples(examples):
    docs, labels_df = examples
    single_example_model = fit_quality_model(
        docs, labels_df, TrainingConfig(max_examples=1)
    )
    assert (
        score_quality(docs, single_example_model)
        .select(col("score") > 0.5)
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize("size", [50, 4001, 4100])
def test_epoch_visits_every_example_in_shard(spark, size):
    """Each example has a unique feature, whose weight is updated only if the example is visited."""
    shard = spark.range(size).selectExpr(
        "id AS draw",
        "1D AS target",
        "array(int(id)) AS slots",
        "array(1F) AS values",
        "0 AS shard",
    )
    initial_params = np.zeros((2, size), np.float32)
    weights, _ = quality_classifier._train_and_average(
        shard, initial_params, rate=0.3, penalty=0.003
    )
    assert np.count_nonzero(weights) == size


def test_model_fitted_without_labels_returns_neutral_scores(spark, examples):
    docs, _ = examples
    untrained_model = fit_quality_model(docs, labels(spark, []))
    assert set(rows(score_quality(docs, untrained_model).select("score"))) == {(0.5,)}


def reference_features(text: str, metadata: list[int]) -> dict[int, float]:
    words = text.split()
    patterns = quality_classifier._WORD_SHAPE_PATTERNS
    stats_offset = 2**16 + 2**12
    lowercase_words = np.array([word.lower().encode() for word in words], object)
    bucket_counts = Counter(
        (pd.util.hash_array(lowercase_words, categorize=False) % 2**16).tolist()
    )
    counts = [
        *(sum(bool(regex.search(pattern, w)) for w in words) for pattern in patterns),
        len(words) - len(bucket_counts),
        sum(a == b for a, b in itertools.pairwise(words)),
        text.count("\n"),
        sum(map(len, words)) / 16,
    ]
    ratios = [min(n / max(len(words), 1), 1) for n in counts] + [
        math.log2(1 + len(words)) / 16
    ]
    bins = (
        stats_offset + 12 + 8 * i + min(int(8 * ratio**0.5), 7)
        for i, ratio in enumerate(ratios)
    )
    return (
        {bucket: (n / len(words)) ** 0.5 for bucket, n in bucket_counts.items()}
        | {stats_offset + i: 3 * ratio for i, ratio in enumerate(ratios)}
        | dict.fromkeys([*bins, *metadata, stats_offset + 12 * 9], 1)
    )


def test_features_match_brute_force():
    rng = random.Random(1)
    vocabulary = [
        "the",
        "The",
        "THE",
        "é.",
        "x1",
        "$$",
        "what?!",
        "a" * 25,
        "\n",
        "42",
        "end.",
    ]
    texts = ["", " \n", *(" ".join(rng.choices(vocabulary, k=n)) for n in range(1, 40))]
    indices, values, offsets = quality_classifier._extract_features(
        pa.array(texts), pa.array([[2**16 + i] for i in range(len(texts))])
    )
    for i, (start, end) in enumerate(itertools.pairwise(offsets)):
        actual = dict(zip(indices[start:end].tolist(), values[start:end].tolist()))
        assert actual == pytest.approx(reference_features(texts[i], [2**16 + i]))


def test_gradient_step_matches_numerical_gradient():
    batch = {
        "slots": [[0, 1, 3], [1, 2], [3]],
        "values": [[1.0, 0.5, 2.0], [0.3, 1.0], [1.0]],
    }
    batch["target"] = [1.0, 0.0, 0.5]

    def log_loss(parameters: np.ndarray) -> float:
        losses = []
        for indices, values, target in zip(*batch.values()):
            terms = [
                parameters[:, index] * value for index, value in zip(indices, values)
            ]
            interactions = sum(
                a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2)
            )
            margin = sum(term[0] for term in terms) + interactions
            losses.append(math.log1p(math.exp(margin)) - target * margin)
        return np.mean(losses)

    initial_params = np.random.default_rng(3).normal(0, 0.7, (4, 5))
    deltas = 1e-5 * np.eye(initial_params.size).reshape(-1, *initial_params.shape)
    gradient = [
        (log_loss(initial_params + delta) - log_loss(initial_params - delta)) / 2e-5
        for delta in deltas
    ]
    updated_params = initial_params.astype(np.float32)
    quality_classifier._gradient_step(updated_params, pa.record_batch(batch), 1.0)
    assert (initial_params - updated_params).ravel() == pytest.approx(
        gradient, abs=1e-5
    )
