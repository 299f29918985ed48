import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from mailquarry.llm import language_id, queries
from mailquarry.llm.language_id import (
    count_ngrams,
    identify_languages,
    build_language_model,
    viterbi,
)
from tests.llm.corpus import (
    documents,
    add_conflicting_columns,
    collect_without_conflicting_columns,
)
from tests.support import read_rows, rows

SAMPLES = {
    "en": "the weather was fine and they thought that they would walk through the town with him",
    "de": "das Wetter war schön und sie dachten dass sie mit ihm durch die Stadt gehen würden",
    "ru": "погода была хорошей и они думали что пойдут с ним по городу",
    "hi": "मौसम अच्छा था और उन्होंने सोचा कि वे शहर में घूमेंगे",
}


@pytest.fixture(scope="module")
def model(spark):
    invalid = [{"text": "no language"}, {"lang": "xx", "text": "123"}, {"lang": "yy"}]
    samples = ({"lang": lang, "text": text} for lang, text in SAMPLES.items())
    return build_language_model(
        count_ngrams(add_conflicting_columns(documents(spark, *samples, *invalid)))
    )


def test_viterbi_finds_optimal_path():
    bounds = np.array([0, 3, 3, 9, 10, 16, 18])
    for seed in range(20):
        scores = np.random.default_rng(seed).normal(0, 2, (18, 3))
        scores[seed % 18, seed % 3] = -np.inf
        labels = viterbi(scores, bounds, 1.5)
        for emissions, actual in zip(
            np.split(scores, bounds[1:-1]), np.split(labels, bounds[1:-1])
        ):
            path_scores = {
                path: sum(map(np.take, emissions, path))
                - 1.5 * np.count_nonzero(np.diff(path))
                for path in itertools.product(range(3), repeat=len(emissions))
            }
            assert path_scores[tuple(actual)] == pytest.approx(
                max(path_scores.values())
            )


def test_segments_mixed_text_without_splitting_on_single_foreign_word(spark, model):
    parts = [
        ("They thought that the schön town would walk with the weather", "en"),
        ("und sie würden durch die Stadt gehen", "de"),
        ("и", "ru"),
        ("मौसम अच्छा था", "hi"),
    ]
    text = "😀 " + ", ".join(words for words, _ in parts) + "."
    result = identify_languages(documents(spark, text), model).first()
    assert [(text[start:end], lang) for start, end, lang in result.spans] == parts
    letters = [len(words.replace(" ", "")) for words, _ in parts]
    assert (result.lang_pred, result.score) == (
        "en",
        pytest.approx(letters[0] / sum(letters)),
    )
    assert (
        len(
            identify_languages(documents(spark, text), model, switch_penalty=1)
            .first()
            .spans
        )
        == 6
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == sorted(SAMPLES)
    long_text = f"{SAMPLES['en']} " * 1000 + f"{SAMPLES['de']} " * 1500
    docs = documents(
        spark,
        None,
        "",
        "12 \u0301?!",
        "天気",
        long_text,
        {"doc_id": None, "text": "ПОГОДА", "lang": "de"},
    )
    labelled = collect_without_conflicting_columns(
        identify_languages(add_conflicting_columns(docs.union(docs), "score"), model)
    )
    results = {
        r["doc_id"]: (r["lang_pred"], round(r["score"], 2), len(r["spans"]))
        for r in labelled
    }
    assert len(labelled) == 12
    assert results[0] == results[1] == results[2] == ("und", 0, 0)
    assert results[3][0] in SAMPLES and results[3][1] < 0.5
    assert (results[4], results[None]) == (("de", 0.59, 2), ("ru", 1, 1))


def test_handles_empty_tables(spark, model):
    assert rows(identify_languages(documents(spark), model)) == []
    empty_model = build_language_model(count_ngrams(documents(spark)))
    assert (
        identify_languages(documents(spark, "words"), empty_model).first().lang_pred
        == "und"
    )


def test_raises_when_model_exceeds_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1"):
        build_language_model(
            count_ngrams(documents(spark, *({"lang": x, "text": x} for x in "ab")))
        )


def test_held_out_accuracy(spark, small_archive):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(small_archive, "documents")
    }
    results = queries.document_languages(spark, small_archive).collect()
    assert sorted(row.doc_id for row in results) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in results
    )
    assert all(0 <= row.score <= 1 for row in results)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        >= 0.98
    )


def reference_ngram_slots(word: str) -> list[int]:
    code_points = [*map(ord, word.lower()), 0]
    multiplier = 0x9E3779B1
    slots = []
    prefixes = [0] * len(code_points)
    for n in (1, 2, 3):
        hashes = [
            ((h + n) * multiplier ^ p) * multiplier % 2**32
            for h, p in zip(prefixes, code_points)
        ]
        slots, prefixes = slots + [ngram_hash >> 16 for ngram_hash in hashes], [
            0,
            *hashes,
        ]
    return slots


def plain_margins(word: str) -> dict[str, float]:
    scores = {}
    for lang in ["ru"] if word in SAMPLES["ru"] else ["de", "en"]:
        counts = Counter(
            slot
            for token in SAMPLES[lang].split()
            for slot in reference_ngram_slots(token)
        )
        probs = (
            0.99 * counts[slot] / counts.total() + 0.01 / 2**16
            for slot in reference_ngram_slots(word)
        )
        scores[lang] = sum(map(math.log, probs)) / 3
    return {
        lang: max(score - max(scores.values()), -6) for lang, score in scores.items()
    }


def plain_result(words: list[str]) -> tuple | None:
    """Return the language, score and spans by brute force, or None if the top two paths tie."""

    def score_path(path: tuple) -> float:
        switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(word_margins[lang] for word_margins, lang in zip(margins, path))
            - 10 * switches
        )

    margins = list(map(plain_margins, words))
    best_path, *other_paths = sorted(
        itertools.product(*margins), key=score_path, reverse=True
    )
    if other_paths and score_path(best_path) - score_path(other_paths[0]) < 1e-3:
        return None
    starts = list(itertools.accumulate((len(word) + 1 for word in words), initial=0))
    spans = []
    letters = Counter()
    weighted_probs = Counter()
    for lang, run in itertools.groupby(range(len(words)), best_path.__getitem__):
        run = list(run)
        odds = {
            c: math.exp(sum(margins[i].get(c, -math.inf) for i in run)) for c in SAMPLES
        }
        spans.append((starts[run[0]], starts[run[-1] + 1] - 1, lang))
        letters[lang] += (size := sum(len(words[i]) for i in run))
        weighted_probs[lang] += size * odds[lang] / sum(odds.values())
    lang_pred = min(letters, key=lambda lang: (-letters[lang], lang))
    return (
        lang_pred,
        pytest.approx(weighted_probs[lang_pred] / letters.total(), abs=1e-4),
        spans,
    )


def test_labels_scores_and_spans_match_brute_force(spark, model):
    rng = random.Random(2)
    vocab = (
        f"{SAMPLES['en']} {SAMPLES['de']} они что thing schlecht Wasser other".split()
    )
    texts = [rng.choices(vocab, k=rng.randint(1, 8)) for _ in range(150)] + [
        ["the", "они"]
    ]
    labelled = rows(identify_languages(documents(spark, *texts), model))
    results = zip(labelled, map(plain_result, texts))
    pairs = [(row[-3:], expected) for row, expected in results if expected]
    assert len(pairs) > 100 and all(actual == expected for actual, expected in pairs)
