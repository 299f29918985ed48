import itertools
import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from mailquarry.llm import queries, settings, stages
from mailquarry.llm.mixing import MixLevel, MixRecipe, compute_leaf_budgets, mix_sources
from mailquarry.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    add_conflicting_columns,
    collect_without_conflicting_columns,
)
from tests.support import make_df, read_rows, rows

MIXING_LEVELS = [
    MixLevel("domain", {"web": 3, "spam": 0}),
    MixLevel("lang"),
    MixLevel("source"),
]
LEAVES = {
    "web en a": 10,
    "web en b": 1000,
    "web de c": 1000,
    "books en d": 1000,
    "spam en e": 99,
}


@pytest.mark.parametrize(
    ("changes", "epochs", "expected"),
    [
        ({"web en a": 1000}, 1, [75, 75, 150, 100]),
        ({}, 1, [10, 140, 150, 100]),
        ({}, 3, [30, 120, 150, 100]),
        ({"web en b": 20}, 1, [10, 20, 270, 100]),
        ({"web en b": 20, "web de c": 30}, 1, [10, 20, 30, 340]),
        ({"web en b": 20, "web de c": 30, "books en d": 40}, 1, [10, 20, 30, 40]),
    ],
    ids=[
        "plenty",
        "source short",
        "epochs",
        "language short",
        "domain short",
        "all short",
    ],
)
def test_unused_budget_is_redistributed_to_siblings_before_ancestors(
    spark, changes, epochs, expected
):
    leaves = [(path.split(), tokens) for path, tokens in (LEAVES | changes).items()]
    leaves_df = make_df(spark, "path ARRAY<STRING>, tokens LONG", leaves)
    budgets = compute_leaf_budgets(
        leaves_df, MixRecipe(MIXING_LEVELS, total_tokens=400, max_epochs=epochs)
    )
    assert rows(budgets.selectExpr("path[2]", "budget")) == list(zip("abcd", expected))


def test_selects_longest_epoch_ordered_prefix_within_each_leaf_budget(
    spark, as_on_a_cluster
):
    rng = random.Random(3)
    records = [
        {"source": "small" if i % 20 == 0 else "hot", "n_chars": rng.randint(1, 50)}
        for i in range(900)
    ]
    docs = documents(spark, *records)
    recipe = MixRecipe(
        [MixLevel("source", {"hot": 3})], total_tokens=12_000, max_epochs=4, seed=8
    )
    mixed = mix_sources(docs.repartition(7), recipe, col("n_chars"))

    doc_epochs = docs.withColumn("epoch", explode(lit([0, 1, 2, 3])))
    ordered_samples = rows(
        doc_epochs.selectExpr("epoch", "xxhash64(8, epoch, doc_id)", "doc_id")
    )
    expected = []
    for source, budget in (("hot", 9000), ("small", 3000)):
        samples = [
            sample
            for sample in ordered_samples
            if records[sample[2]]["source"] == source
        ]
        running_totals = itertools.accumulate(
            records[doc_id]["n_chars"] for *_, doc_id in samples
        )
        expected += [
            sample for sample, total in zip(samples, running_totals) if total <= budget
        ]
    assert rows(mixed.select("epoch", "shuffle_key", "doc_id")) == sorted(expected)
    assert max(expected)[0] == 2


def test_mixing_handles_edge_case_rows_and_empty_input(spark):
    records = [{"n_chars": n} for n in (5, 0, None, 2**40)]
    docs = documents(
        spark,
        *records,
        {"doc_id": 0, "n_chars": 5},
        {"doc_id": None, "n_chars": 1, "lang": "en"},
    )
    recipe = MixRecipe(
        [MixLevel("lang"), MixLevel("source")], corpus_share=5, max_epochs=2
    )
    mixed = collect_without_conflicting_columns(
        mix_sources(add_conflicting_columns(docs, "epoch"), recipe, col("n_chars"))
    )
    sample_counts = Counter((row["doc_id"], row["epoch"]) for row in mixed)
    assert sample_counts == Counter(itertools.product([0, 0, 3, None], [0, 1]))
    assert (
        rows(mix_sources(docs, replace(recipe, total_tokens=0), col("n_chars"))) == []
    )
    assert rows(mix_sources(documents(spark), recipe, col("n_chars"))) == []


def test_weights_must_not_be_negative():
    with pytest.raises(ValueError, match="lang"):
        MixLevel("lang", {"en": -1})


def reference_budgets(
    leaves: dict[tuple, int], recipe: MixRecipe, total_budget, path: tuple = ()
) -> dict:
    """Allocate budgets by weight, capping each child at its capacity and redistributing the excess."""
    if len(path) == len(recipe.levels):
        return {path: math.floor(round(total_budget, 6))}
    level, capacity, allocated = recipe.levels[len(path)], Counter(), {}
    for leaf, tokens in leaves.items():
        if leaf[: len(path)] == path:
            capacity[leaf[len(path)]] += tokens * recipe.max_epochs
    while pending := {
        c: level.weights.get(c, level.default) for c in capacity if c not in allocated
    }:
        rate = (total_budget - sum(allocated.values())) / sum(pending.values())
        capped = {
            c: capacity[c]
            for c, weight in pending.items()
            if capacity[c] <= rate * weight
        }
        allocated |= capped or {
            child: rate * weight for child, weight in pending.items()
        }
    subtree_budgets = (
        reference_budgets(leaves, recipe, share, (*path, child))
        for child, share in allocated.items()
    )
    return {
        leaf: budget for budgets in subtree_budgets for leaf, budget in budgets.items()
    }


@pytest.mark.parametrize("share", [0.3, 1.2, 1.9])
def test_random_tree_budgets_match_brute_force(spark, share):
    rng = random.Random(share)
    paths = rng.sample(list(itertools.product(["a", "b", "c", None], repeat=3)), 40)
    leaves = {path: rng.choice([100, 100, rng.randint(1, 50_000)]) for path in paths}
    levels = [
        MixLevel(name, {"a": rng.random(), "b": 2})
        for name in ("domain", "lang", "source")
    ]
    recipe = MixRecipe(levels, corpus_share=share, max_epochs=2)
    leaves_df = make_df(spark, "path ARRAY<STRING>, tokens LONG", list(leaves.items()))
    actual = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(leaves_df, recipe).collect()
    }
    assert actual == reference_budgets(leaves, recipe, share * sum(leaves.values()))


def test_training_mix_query_matches_brute_force(spark, small_archive):
    domains = {
        source: name
        for name, sources in settings.DOMAIN_SOURCES.items()
        for source in sources
    }
    token_counts = defaultdict(dict)
    recipe = settings.RECIPE
    for row in read_rows(small_archive, "documents"):
        path = (
            domains.get(row["source"], settings.DEFAULT_DOMAIN),
            row["lang"],
            row["source"],
        )
        token_counts[path][row["doc_id"]] = len(
            re.findall(r"\S+", row["text"], re.ASCII)
        )
    leaves = {path: sum(counts.values()) for path, counts in token_counts.items()}
    docs = read_corpus(spark, small_archive, "documents")
    doc_epochs = docs.withColumn("epoch", explode(lit([0, 1])))
    ordered_samples = rows(
        doc_epochs.selectExpr("epoch", "xxhash64(1, epoch, doc_id)", "doc_id")
    )
    expected = []
    for path, budget in reference_budgets(
        leaves, recipe, 0.8 * sum(leaves.values())
    ).items():
        samples = [
            (doc_id, epoch)
            for epoch, _, doc_id in ordered_samples
            if token_counts[path].get(doc_id)
        ]
        running_totals = itertools.accumulate(
            token_counts[path][doc_id] for doc_id, _ in samples
        )
        expected += [
            sample for sample, total in zip(samples, running_totals) if total <= budget
        ]
    mixed = queries.training_mix(spark, small_archive)
    assert rows(mixed.select("doc_id", "epoch")) == sorted(expected)


def test_mixing_stage_uses_existing_domain_column(spark):
    docs = documents(spark, *[{"text": "word", "source": "src1"}] * 700)
    docs_with_domain = docs.withColumn(
        "Domain", expr("if(doc_id < 350, 'web', 'books')")
    )
    mixed = stages.draw_training_mix(spark, docs_with_domain, "")
    assert rows(mixed.groupBy("Domain").count()) == [("books", 160), ("web", 400)]
