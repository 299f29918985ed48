"""Encode batches of text as token ids with the ``tokenizers`` library."""

import array
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mailquarry.llm.words import sizes_to_offsets, concat_ranges, split_ascii_words

# A batch's concatenated token ids and per-text offsets. The last offset is the total token count.
Encoded = tuple[np.ndarray, np.ndarray]

# Word cache size limit. A full cache uses about 150 MB per task.
_REMEMBERED_WORDS = 1 << 20
# The scripts below this code point (Latin, Greek and Cyrillic) have no combining letters.
_ALPHABETS_END = 0x530
_TRIAL_TEXT = " The quick,\tÉtude  über\r\nit's 1234 (é). McDonald! x\u00a0y\n\nend. "


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and the end-of-text id appended to every text.

    ``by_words`` tokenises each distinct word once and caches the result, which is many times
    faster. It requires a tokenizer that drops whitespace, keeps runs of letters intact and splits
    punctuation from them, so that a text's ids are the concatenation of its words' ids. A
    ``ValueError`` is raised if word-level and full-text encoding differ on a sample text.
    """

    definition: str
    end_id: int
    by_words: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.end_id < 2**31:
            raise ValueError(f"{self.end_id} is no token id")
        if self.by_words:
            tokenizer = self._tokenizer()
            sample = pa.array([_TRIAL_TEXT])
            ids_by_text, ids_by_word = (
                factory(tokenizer)(sample)[0]
                for factory in (_make_text_encoder, _make_word_encoder)
            )
            if not np.array_equal(ids_by_text, ids_by_word):
                raise ValueError(
                    "This tokenizer's ids for a text are not those of its words"
                )

    def encoder(self) -> Callable[[pa.Array], Encoded]:
        """Return a per-task function that encodes batches of non-null texts.

        It appends ``end_id`` to each text but does not add the tokenizer's special tokens.
        """
        base_encoder = (_make_word_encoder if self.by_words else _make_text_encoder)(
            self._tokenizer()
        )

        def encode(texts: pa.Array) -> Encoded:
            ids, offsets = base_encoder(texts)
            return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

        return encode

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Encoded]:
    return lambda texts: _concat_packed_ids(
        [_encode_to_bytes(tokenizer, text) for text in texts.to_pylist()]
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Encoded]:
    cache = _WordIdCache(tokenizer)

    def encode(texts: pa.Array) -> Encoded:
        words = split_ascii_words(texts)
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False)
        ids, offsets = _concat_packed_ids(list(map(cache.__getitem__, unique_words)))
        cache.trim()
        sizes = np.diff(offsets)[words.ids]
        return (
            ids[concat_ranges(offsets[words.ids], sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )

    return encode


class _WordIdCache(dict):
    """Cache of packed token ids by word. Words are tokenised on first lookup."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _normalized_letter_map(tokenizer)
        letters = "".join(map(chr, self._spellings))
        delimiters = "".join(
            c
            for c in string.punctuation
            if _pre_tokenize(tokenizer, f"a{c}")[:1] == ["a"]
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        use_fast_path = (
            letters
            and delimiters
            and not any(token[:1].isalpha() for token in added_tokens)
        )
        # Match a run of letters and an optional suffix that starts with a punctuation delimiter.
        self._split = use_fast_path and re.compile(
            f"([{letters}]+)([{re.escape(delimiters)}].*)?"
        )

    def __missing__(self, word: str) -> bytes:
        if not (match := self._split and self._split.fullmatch(word)):
            ids = _encode_to_bytes(self._tokenizer, word)
        elif match[2]:
            ids = self[match[1]] + self[match[2]]
        else:
            # Call the model directly: normalisation and pre-tokenisation cost more than the model
            # does, and for a run of letters they reduce to a per-character mapping.
            tokens = self._model.tokenize(word.translate(self._spellings))
            ids = array.array("I", [token.id for token in tokens]).tobytes()
        self[word] = ids
        return ids

    def trim(self) -> None:
        """If the cache exceeds its size limit, evict the newest entries down to half the limit.

        The oldest entries are kept because frequent words tend to be seen first.
        """
        if len(self) > _REMEMBERED_WORDS:
            for _ in range(len(self) - _REMEMBERED_WORDS // 2):
                self.popitem()


def _normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map code points to their normalised form, for letters that do not split a word."""
    letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
    normalized = {
        letter: "".join(_pre_tokenize(tokenizer, letter)) for letter in letters
    }
    return {
        ord(c): form
        for c, form in normalized.items()
        if _pre_tokenize(tokenizer, f"a{c}a") == [f"a{form}a"]
    }


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenise text into the strings that the tokenizer's model receives."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    text = text if normalizer is None else normalizer.normalize_str(text)
    return (
        [text]
        if pre_tokenizer is None
        else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
    )


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return array.array(
        "I", tokenizer.encode(text, add_special_tokens=False).ids
    ).tobytes()


def _concat_packed_ids(packed_ids: list[bytes]) -> Encoded:
    sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
    return np.frombuffer(b"".join(packed_ids), np.uint32), sizes_to_offsets(sizes)
