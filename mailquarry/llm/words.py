"""Tokenize a batch of texts into flat arrays, so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Base for Karp-Rabin fingerprints modulo 2^64: an odd number with well-distributed bits.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, where text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        return np.diff(sizes_to_offsets(vocab_values[self.ids])[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every lowercased word, deterministic across processes."""
        lowercase_vocab = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return pd.util.hash_array(lowercase_vocab, categorize=False)[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace."""
    return _dictionary_encode(pc.utf8_split_whitespace(texts))


def split_ascii_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace only."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def count_ascii_words(texts: pa.Array) -> pa.Array:
    """Count the words ``split_ascii_words`` would find in each text, without materializing them."""
    joined = b" ".join([*texts.cast(pa.binary()).to_pylist(), b""])
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    word_ends = np.flatnonzero(~is_space[:-1] & is_space[1:])
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return pa.array(np.diff(np.searchsorted(word_ends, offsets)), pa.int64())


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of letters and digits, dropping punctuation."""
    words = split_words(texts)
    terms = _dictionary_encode(
        pc.split_pattern_regex(words.vocabulary, r"[^\pL\pM\pN]+")
    )
    terms_per_word = terms.counts[words.ids]
    ids = terms.ids[concat_ranges(terms.bounds[words.ids], terms_per_word)]
    return TokenizedTexts(
        terms.vocabulary, ids, sizes_to_offsets(terms_per_word)[words.bounds]
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin fingerprint of every sliding window over unsigned 64-bit values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    fingerprints = np.zeros(num_windows, np.uint64)
    for shift in range(window_size):
        fingerprints += hashes[shift : shift + num_windows]
        fingerprints *= HASH_BASE
    return fingerprints


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these sizes, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element in a flat array with the given segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _dictionary_encode(word_lists: pa.Array) -> TokenizedTexts:
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    not_empty = pc.binary_length(words).to_numpy() > 0
    offsets = sizes_to_offsets(not_empty)[
        sizes_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[not_empty], offsets
    )
