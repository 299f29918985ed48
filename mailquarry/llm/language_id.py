"""Span-level language identification.

A word's candidate languages are limited to those written in its script. The word is scored against
each candidate by its character n-grams, and Viterbi decoding picks the label sequence with the
highest total score, applying a penalty for every language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mailquarry.llm.batches import make_text_udf, slice_text_batches
from mailquarry.llm.rows import pack_row, unpack_row, sanitize_text
from mailquarry.llm.scripts import (
    MAX_NGRAM_LENGTH,
    NUM_NGRAM_SLOTS,
    NUM_SCRIPTS,
    ScriptWords,
    compute_ngram_offsets,
    hash_ngrams,
    tokenize_by_script,
)
from mailquarry.llm.words import to_list_array, sizes_to_offsets, segment_ids
from mailquarry.plans.checkpoints import materialize

UNDETERMINED = "und"
# Caps the model, which is sent to every task, at 128 MB.
MAX_LANGUAGES = 512

_ADDED = ("lang_pred", "score", "spans")
_RESULT = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start BIGINT, end BIGINT, lang STRING>>"
# Minimum fraction of a language's words in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.02
# Probability mass spread uniformly over the n-gram slots, so that none has zero probability.
_SMOOTHING = 0.01
# Caps how much a single word, such as a name, can count against a candidate language, in nats.
_MAX_WORD_MARGIN = 6.0


class LanguageModel(NamedTuple):
    """Per-language n-gram log probabilities (``log_shares``) and script mask (``written_in``)."""

    languages: list[str]
    log_shares: np.ndarray
    written_in: np.ndarray


def count_ngrams(
    docs: DataFrame, *, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Return ``(lang, slot, n)`` counts over all rows with a language, including duplicates.

    The slots after the n-gram slots hold word counts per script. Each task pre-aggregates its rows
    before the shuffle.
    """
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    partial_counts = labelled.dropna().mapInArrow(
        _count_batch_ngrams, "lang STRING, slot BIGINT, n BIGINT"
    )
    return partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def build_language_model(counts: DataFrame) -> LanguageModel:
    """Build a model from ``count_ngrams`` output. Raise if it exceeds ``MAX_LANGUAGES``."""
    counts = materialize(counts)
    lang_rows = counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")
    languages = sorted(row.lang for row in lang_rows)
    count_table = counts.toArrow()
    matrix = np.zeros((len(languages), NUM_NGRAM_SLOTS + NUM_SCRIPTS))
    lang_idx = pc.index_in(
        count_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    matrix[lang_idx, count_table["slot"].to_numpy()] = count_table["n"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(1, keepdims=True)
        for part in np.hsplit(matrix, [NUM_NGRAM_SLOTS])
    )
    log_probs = np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / NUM_NGRAM_SLOTS)
    return LanguageModel(
        languages, log_probs.astype(np.float32), script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, without a shuffle.

    Spans are ``(start, end, lang)`` in code points, from the start of their first word to the end
    of their last. ``lang_pred`` is the language with the most letters, with ties broken by name.
    ``score`` is its fraction of the letters, each weighted by the posterior probability of its
    span's language.

    If a text has no letters or the model has no languages, the result is ``und`` with a score of 0
    and no spans. For a script that no language uses, all languages are candidates. Duplicate rows
    get identical results, and empty input returns no rows.
    """
    predict_udf = make_text_udf(partial(_predict_slice, model, switch_penalty), _RESULT)
    labelled = docs.select(
        pack_row(docs, _ADDED), predict_udf(sanitize_text(text)).alias("result")
    )
    return unpack_row(labelled, "result.*")


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best column for each row of ``scores``, per sequence delimited by ``offsets``.

    All sequences are decoded in lockstep, sorted longest first, so step t operates on a prefix of
    them. On a tie, a path stays in its current column.
    """
    sizes = np.diff(offsets)
    seq_idx = segment_ids(offsets)
    rank = np.argsort(np.argsort(-sizes, kind="stable"))
    step = np.arange(len(scores)) - offsets[seq_idx]
    step_offsets = sizes_to_offsets(np.bincount(step))
    packed_idx = step_offsets[step] + rank[seq_idx]
    steps = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))

    # Forward pass: each cell becomes its best path score relative to the best path in its row.
    trellis = np.empty_like(scores)
    trellis[packed_idx] = scores
    previous = np.zeros((len(sizes), scores.shape[1]), scores.dtype)
    for start, end in steps:
        current = trellis[start:end]
        current += np.maximum(previous[: end - start], -penalty)
        current -= current.max(axis=1, keepdims=True)
        previous = current

    best_labels = trellis.argmax(axis=1)
    labels = np.empty(len(scores), np.int64)
    next_labels = labels[:0]
    rows = np.arange(len(scores))
    for start, end in reversed(steps):
        labels[start:end] = best_labels[start:end]
        active = slice(start, start + len(next_labels))
        np.copyto(
            labels[active],
            next_labels,
            where=trellis[rows[active], next_labels] >= -penalty,
        )
        next_labels = labels[start:end]
    return labels[packed_idx]


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(NUM_NGRAM_SLOTS + NUM_SCRIPTS))
    for docs in slice_text_batches(batches):
        for lang in docs["lang"].unique():
            words = tokenize_by_script(
                docs["text"].filter(pc.equal(docs["lang"], lang)).to_pylist()
            )
            weights = np.repeat(
                np.bincount(words.entry),
                np.diff(compute_ngram_offsets(words.vocabulary)),
            )
            counts = counts_by_lang[lang.as_py()]
            counts[NUM_NGRAM_SLOTS:] += np.bincount(words.script, minlength=NUM_SCRIPTS)
            for slots in hash_ngrams(words.vocabulary):
                counts[:NUM_NGRAM_SLOTS] += np.bincount(slots, weights, NUM_NGRAM_SLOTS)
    for lang, counts in counts_by_lang.items():
        slots = np.flatnonzero(counts)
        columns = [pa.repeat(lang, len(slots)), slots, counts[slots].astype(np.int64)]
        yield pa.record_batch(columns, ["lang", "slot", "n"])


def _score_words(
    model: LanguageModel, words: ScriptWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate languages for the words' scripts and each word's score per candidate."""
    allowed = model.written_in | ~model.written_in.any(axis=0)
    candidates = np.flatnonzero(allowed[:, np.unique(words.script)].any(axis=1))
    starts = compute_ngram_offsets(words.vocabulary)[:-1]
    ngrams = list(hash_ngrams(words.vocabulary))
    vocab_scripts = np.empty(len(starts), np.uint8)
    vocab_scripts[words.entry] = words.script
    script_mask = allowed[candidates][:, vocab_scripts]

    log_likelihoods = [
        np.add.reduceat(sum(map(model.log_shares[c].take, ngrams)), starts)
        for c in candidates
    ]
    scores = np.where(
        script_mask, np.array(log_likelihoods) / MAX_NGRAM_LENGTH, -np.inf
    )
    margins = np.maximum(scores - scores.max(axis=0), -_MAX_WORD_MARGIN)
    return candidates, np.where(script_mask, margins, -np.inf).T.take(
        words.entry, axis=0
    )


def _predict_spans(
    model: LanguageModel, penalty: float, words: ScriptWords
) -> tuple[np.ndarray, ...]:
    """Return each span's first word index, language and that language's posterior probability."""
    if not len(words.entry):
        return tuple(np.zeros((3, 0), np.int64))
    candidates, scores = _score_words(model, words)
    labels = viterbi(scores, words.bounds, penalty)
    span_starts = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(segment_ids(words.bounds), prepend=-1)
    )
    span_scores = np.add.reduceat(scores, span_starts, dtype=np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    posteriors = odds[np.arange(len(span_starts)), labels[span_starts]] / odds.sum(
        axis=1
    )
    return span_starts, candidates[labels[span_starts]], posteriors


def _predict_slice(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    words = tokenize_by_script(
        texts.to_pylist() if model.languages else [""] * len(texts)
    )
    span_starts, span_langs, posteriors = _predict_spans(model, penalty, words)
    span_offsets = np.append(span_starts, len(words.entry))
    span_letters = np.diff(sizes_to_offsets(words.length)[span_offsets])

    # Column 0 (undetermined) always counts zero, so argmax picks it only for texts with no letters.
    lang_names = pa.array([UNDETERMINED, *model.languages])
    text_lang_idx = segment_ids(words.bounds)[span_starts], span_langs + 1
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(lang_names)))
    np.add.at(letter_counts, text_lang_idx, span_letters)
    np.add.at(weighted_counts, text_lang_idx, span_letters * posteriors)
    top_lang = letter_counts.argmax(axis=1)
    score = weighted_counts[np.arange(len(texts)), top_lang] / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    ends = (words.start + words.length)[span_offsets[1:] - 1]
    fields = [words.start[span_starts], ends, lang_names.take(span_langs + 1)]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    spans_per_text = to_list_array(spans, np.searchsorted(span_starts, words.bounds))
    return pa.StructArray.from_arrays(
        [lang_names.take(top_lang), score, spans_per_text], _ADDED
    )
