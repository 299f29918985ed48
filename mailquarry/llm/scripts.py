"""Tokenization of texts into single-script words, and hashing of their character n-grams."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailquarry.llm.words import sizes_to_offsets

# The Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Script ids follow the order above. Letters outside all ranges share one extra id.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
MAX_NGRAM_LENGTH = 3
NUM_NGRAM_SLOTS = 1 << 16

_NON_WORD_SCRIPT = 255
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class ScriptWords(NamedTuple):
    """The words of a batch of texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.

    Each word has a ``start`` offset in its text, a ``length``, a ``script`` id and an ``entry``
    index into ``vocabulary``, which stores the distinct lowercase words as UTF-32.
    """

    bounds: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array


def tokenize_by_script(texts: list[str]) -> ScriptWords:
    """Split texts into runs of same-script letters and marks. Texts without letters yield none."""
    texts = [text if any(map(str.isalpha, text)) else "" for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    script_table, lowercase_table = _build_character_tables(code_points)
    scripts = script_table[code_points]
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    starts = boundaries[scripts[boundaries] != _NON_WORD_SCRIPT]
    ends = boundaries[scripts[boundaries - 1] != _NON_WORD_SCRIPT]

    letters = lowercase_table[code_points[scripts != _NON_WORD_SCRIPT]]
    offsets = 4 * sizes_to_offsets(ends - starts)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    return ScriptWords(
        bounds,
        starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        ends - starts,
        scripts[starts],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def compute_ngram_offsets(vocabulary: pa.Array) -> np.ndarray:
    """Return each word's start offset in the ``hash_ngrams`` arrays, then the total length."""
    char_offsets = (
        np.frombuffer(vocabulary.buffers()[1], np.int64, len(vocabulary) + 1) // 4
    )
    return char_offsets + np.arange(len(char_offsets))


def hash_ngrams(vocabulary: pa.Array) -> Iterator[np.ndarray]:
    """For each n, yield the hash slots of the n-grams ending at each letter and after each word."""
    offsets = compute_ngram_offsets(vocabulary)
    in_word = np.ones(offsets[-1], bool)
    in_word[offsets[1:] - 1] = False
    code_points = np.zeros(offsets[-1], np.uint32)
    code_points[in_word] = np.frombuffer(
        vocabulary.buffers()[2], np.uint32, in_word.sum()
    )
    prefix_hashes = np.zeros_like(code_points)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            (prefix_hashes + np.uint32(length)) * _HASH_MULTIPLIER ^ code_points
        ) * _HASH_MULTIPLIER
        yield hashes >> 16
        prefix_hashes = np.roll(hashes * in_word, 1)


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build script id and lowercase lookup tables for the code points in the input."""
    counts = np.bincount(code_points)
    script_table = np.full(len(counts), NUM_SCRIPTS - 1, np.uint8)
    lowercase_table = np.zeros(len(counts), "u4")
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            script_table[first : last + 1] = script_id
    for code_point in np.flatnonzero(counts):
        lowercase_table[code_point] = ord(chr(code_point).lower()[0])
        if unicodedata.category(chr(code_point))[0] not in "LM":
            script_table[code_point] = _NON_WORD_SCRIPT
    return script_table, lowercase_table
