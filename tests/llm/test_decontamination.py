import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailquarry.llm import decontamination
from mailquarry.llm.decontamination import (
    TilingConfig,
    decontaminate,
    find_leaks,
    mark_contaminated,
    detect_contamination,
)
from mailquarry.llm.tables import SCHEMAS
from mailquarry.llm.tiling import greedy_string_tiling
from mailquarry.plans.checkpoints import materialize
from tests.llm.corpus import (
    documents,
    random_words,
    add_conflicting_columns,
    collect_without_conflicting_columns,
)
from tests.support import NO_BROADCAST, assert_same_rows, make_df, rows
from tests.support import settings as session_settings

TOKENS = st.lists(st.integers(1, 3), max_size=30)


def reference_tiles(item: list, text: list, min_tile: int) -> list[tuple]:
    """Compute tiles by brute force, repeatedly finding and marking the longest unmarked match."""
    item, text, tiles = list(item), list(text), []

    def match_length(i, j):
        pairs = list(zip(item[i:], text[j:]))
        return next(
            (k for k, (a, b) in enumerate(pairs) if a is None or a != b), len(pairs)
        )

    while True:
        matches = (
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        )
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_tile:
            return tiles
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))


def make_benchmark_df(spark, *items):
    return make_df(
        spark,
        SCHEMAS["benchmark"],
        [(i, words and " ".join(words)) for i, words in items],
    )


@given(TOKENS, TOKENS, st.integers(1, 4))
@settings(max_examples=300, deadline=None, database=None)
def test_tiling_matches_brute_force(item, text, min_tile):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(text, np.uint64), min_tile
    )
    assert tiles == reference_tiles(item, text, min_tile)


def test_tiles_repeated_tokens_without_enumerating_matches():
    item = np.ones(20_000, np.uint64)
    text = np.ones(300_000, np.uint64)
    item[12_000] = 2
    assert greedy_string_tiling(item, text, 4) == [
        (0, 0, 12_000),
        (12_001, 12_000, 7_999),
    ]


def test_fingerprint_collisions_do_not_produce_false_tiles():
    # A Thue-Morse word of this length and its complement have the same fingerprint modulo 2^64.
    item = np.array([1 + i.bit_count() % 2 for i in range(2048)], np.uint64)
    assert greedy_string_tiling(item, 3 - item, 4) == [(0, 1024, 1024), (1024, 0, 1024)]


def test_seed_join_matches_all_pairs_comparison(spark, as_on_a_cluster):
    rng = random.Random(6)
    items = [rng.choices("abcde", k=rng.randint(2, 16)) for _ in range(12)]
    texts = [
        rng.choices("abcdef", [5, 5, 5, 5, 5, 2], k=rng.randint(0, 60))
        for _ in range(40)
    ]
    tiled = [
        (d, i, reference_tiles(item, text, 3))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    scored = [
        (d, i, sum(n for *_, n in tiles) / len(items[i]), tiles)
        for d, i, tiles in tiled
    ]
    expected = [pair for pair in scored if pair[2] >= 0.5]
    leaks = find_leaks(
        documents(spark, *texts),
        make_benchmark_df(spark, *enumerate(items)),
        TilingConfig(3, 0.5),
    )
    assert 20 < len(expected) < 200
    assert rows(leaks) == expected


def test_long_excerpt_is_flagged_regardless_of_coverage(spark):
    short = random_words(1, 59)
    long = random_words(2, 300)
    scattered = [
        word
        for start in range(0, 280, 40)
        for word in long[start : start + 4] + ["and"]
    ]
    halves = [long[100 : 100 + size] + ["and"] + long[:13] for size in (13, 12)]
    docs = documents(
        spark,
        short[:29],
        long[80:220],
        long[-25:],
        scattered,
        long[-24:],
        long[:24] * 3,
        *halves,
    )
    leaks = find_leaks(docs, make_benchmark_df(spark, (1, short), (2, long)))
    expected = [(0, 1, 29 / 59), (1, 2, 140 / 300), (2, 2, 25 / 300), (6, 2, 26 / 300)]
    assert rows(leaks.drop("tiles")) == expected
    clean_docs = decontaminate(docs, make_benchmark_df(spark, (2, long)))
    assert rows(clean_docs.select("doc_id")) == [(0,), (3,), (4,), (5,), (7,)]


def test_long_items_match_all_pairs_and_only_shared_seeds_are_fetched(
    spark, monkeypatch
):
    def sample_excerpt(item: list[str], size: int) -> list[str]:
        start = rng.randrange(len(item) - size)
        return [*item[start : start + size], "and"]

    def capture_candidates(windows, items):
        candidates.append(candidate_pairs(windows, items))
        return candidates[0]

    rng = random.Random(8)
    candidates = []
    candidate_pairs = decontamination._candidate_pairs
    items = [
        random_words(seed, 110 + 90 * seed) + ["ha"] * 30 * (seed == 1)
        for seed in range(6)
    ]
    texts = [["ha"] * 24, ["ha"] * 25]
    for _ in range(150):
        source, sizes = rng.choice(items), rng.choice(
            [[12] * 9, [13, 13], [24], [25], [5], [9]]
        )
        boilerplate = [sample_excerpt(item, 4) for item in items for _ in range(3)]
        texts.append(
            sum([*boilerplate, *(sample_excerpt(source, size) for size in sizes)], [])
        )
    token_ids = {word: n for n, word in enumerate(sum(items, ["", "and"]))}
    expected = []
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        encoded = (
            np.array([token_ids[word] for word in seq], np.uint64)
            for seq in (item, text)
        )
        tiles = greedy_string_tiling(*encoded, 4)
        covered, quoted = (
            sum(n for *_, n in tiles if n >= min_length) for min_length in (4, 13)
        )
        if 2 * covered >= len(item) or quoted >= 25:
            expected.append((d, i, covered / len(item), tiles))

    monkeypatch.setattr(decontamination, "_candidate_pairs", capture_candidates)
    leaks = find_leaks(
        documents(spark, *texts), make_benchmark_df(spark, *enumerate(items))
    )
    assert rows(leaks) == expected
    n_pairs, n_seeds = candidates[0].selectExpr("count(*)", "sum(size(seeds))").first()
    assert 40 < len(expected) < n_pairs < len(texts) and n_seeds < 60 * n_pairs


def test_handles_reordered_passages_and_edge_cases(spark):
    item = random_words(1, 20)
    other = random_words(2, 30)
    docs = documents(
        spark,
        item[14:] + ["and"] + item[7:14] + ["then"] + item[:7],
        [f'"{word.upper()}",' for word in item] + other,
        random_words(3, 200_000) + item[:10],
        item[:9] * 5,
        random.Random(1).sample(item, 20),
        None,
        "",
        {"doc_id": 0, "text": " ".join(item)},
        {"doc_id": None, "text": " ".join(item)},
    )
    items = make_benchmark_df(
        spark, (7, item), (7, item), (5, other), (8, None), (9, item[:3])
    )
    docs = add_conflicting_columns(docs, "item_id", "coverage")
    leaks = materialize(find_leaks(docs, add_conflicting_columns(items, "doc_id")))
    marked = collect_without_conflicting_columns(mark_contaminated(docs, leaks))
    actual = [
        (r["doc_id"], r["leaked_items"], r["item_id"], r["coverage"])
        for r in marked
        if r["contaminated"]
    ]
    assert sorted(actual) == [
        (0, 1, 7, 1.0),
        (0, 1, 7, 1.0),
        (1, 2, 5, 1.0),
        (2, 1, 7, 0.5),
    ]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs.select("doc_id", "coverage")) == [
        (i, "mine") for i in (3, 4, 5, 6)
    ]


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_rows_with_duplicate_or_null_keys_are_checked_independently(spark, overrides):
    leak, clean = (" ".join(random_words(seed, 20)) for seed in (1, 2))
    cases = [
        (1, leak, 7),
        (1, clean, None),
        (None, leak, 7),
        (None, clean, None),
        (None, leak, 7),
    ]
    docs = documents(spark, *({"doc_id": key, "text": text} for key, text, _ in cases))
    with session_settings(spark, overrides):
        result = detect_contamination(docs, make_benchmark_df(spark, (7, leak.split())))
        assert_same_rows(rows(result.select("doc_id", "text", "item_id")), cases)


def test_finds_all_items_in_document_containing_entire_benchmark(spark):
    prefix = "which of the following is right".split()
    items = [prefix + random_words(seed, 20) for seed in range(300)]
    docs = documents(
        spark, [word for item in items for word in item], *[prefix * 9] * 500
    )
    leaks = find_leaks(docs, make_benchmark_df(spark, *enumerate(items)))
    assert rows(leaks) == [(0, i, 1.0, [(0, 26 * i, 26)]) for i in range(300)]


def test_empty_tables_have_no_leaks(spark):
    assert (
        rows(find_leaks(documents(spark, random_words(1, 9)), make_benchmark_df(spark)))
        == []
    )
    assert (
        rows(
            find_leaks(
                documents(spark), make_benchmark_df(spark, (1, random_words(1, 9)))
            )
        )
        == []
    )
