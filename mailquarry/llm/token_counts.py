"""Count subword tokens under greedy longest-match tokenisation without materialising them.

The vocabulary is stored as a trie over UTF-8 bytes. On a mismatch, the node's failure link gives
the node at which matching resumes, and a precomputed count gives the number of pieces emitted by
that transition. Each byte is read only once (LinMaxMatch; Song et al., EMNLP 2021).
"""

import base64
import json
from collections import deque
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mailquarry.llm.batches import make_text_udf
from mailquarry.llm.rows import pack_row, unpack_row, sanitize_text
from mailquarry.llm.words import split_words
from mailquarry.sources import files

_OUTPUT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_START = b" "
_ROOT, _NO_LINK = 0, -1
# Regex for the punctuation that each WordPiece pre-tokenizer splits into separate words.
_PUNCTUATION_PATTERNS = {
    "BertPreTokenizer": r"[[:punct:]\pP]",
    "Punctuation": r"[[:punct:]\pP]",
    "Whitespace": r"[^\pL\pM\pN_\s]+",
}


class PreTokenizerConfig(NamedTuple):
    """Normalisation applied to text before it is split on whitespace.

    ``isolated`` is a regex whose matches become separate words.
    """

    lower_case: bool = False
    strip_accents: bool = False
    isolated: str | None = None

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to the form the vocabulary expects."""
        if self.strip_accents:
            texts = pc.replace_substring_regex(
                pc.utf8_normalize(texts, "NFD"), r"\p{Mn}", ""
            )
        if self.isolated:
            texts = pc.replace_substring_regex(texts, self.isolated, r" \0 ")
        return pc.utf8_lower(texts) if self.lower_case else texts


class Automaton(NamedTuple):
    """A vocabulary trie with failure links, stored as lists indexed by node.

    ``children`` maps a byte to a child node, ``link`` is the failure link, and ``popped`` is the
    number of pieces emitted when that link is followed.
    """

    children: list[dict[int, int]]
    link: list[int]
    popped: list[int]

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenise it."""
        children, failure_links, pop_counts = self
        node, n_pieces = _ROOT, 0
        for byte in _WORD_START + word:
            while byte not in children[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _NO_LINK:
                    return 0
            node = children[node][byte]
        while node > _ROOT:
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
        return n_pieces if node == _ROOT else 0


def read_vocabulary(
    spark: SparkSession, location: str
) -> tuple[Automaton, PreTokenizerConfig]:
    """Load and compile a vocabulary file from any file system that Spark can read.

    A WordPiece JSON file also configures lower-casing, accent stripping and punctuation splitting.
    For other formats, the returned config leaves the text unchanged.
    """
    data = files.read_bytes(spark, location)
    config = (
        _parse_pre_tokenizer_config(json.loads(data))
        if location.endswith(".json")
        else PreTokenizerConfig()
    )
    return build_automaton(parse_pieces(location, data)), config


def parse_pieces(path: str, data: bytes) -> list[bytes]:
    """Parse a vocabulary file into pieces, with word-initial pieces prefixed by a space.

    Supports tiktoken rank files, tokenizer JSON files for WordPiece or byte-level models,
    SentencePiece models (requires ``sentencepiece``), and WordPiece lists with one piece per line.
    Merge rules are ignored.
    """
    if path.endswith(".model"):
        return _parse_sentencepiece_vocab(data)
    content = data.decode()
    if path.endswith(".tiktoken"):
        return [
            base64.b64decode(line.split()[0]) for line in content.splitlines() if line
        ]
    if not path.endswith(".json"):
        return _normalize_wordpiece_vocab(content.split(), "##")
    tokenizer = json.loads(content)
    model = tokenizer["model"]
    if model["type"] == "WordPiece":
        return _normalize_wordpiece_vocab(
            model["vocab"], model["continuing_subword_prefix"]
        )
    if (tokenizer["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} does not mark the starts of words")
    # Byte-level vocabularies keep printable bytes as is and remap the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, 256))
    return [
        piece.translate(code_point_to_byte).encode("latin-1")
        for piece in model["vocab"]
    ]


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """Build an automaton from ``parse_pieces`` output. Its size depends only on the vocabulary."""
    children: list[dict[int, int]] = [{}]
    terminal_nodes = set()
    for piece in pieces:
        node = _ROOT
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        terminal_nodes.add(node)

    failure_links = [_NO_LINK] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _ROOT, 1
                continue
            fallback = failure_links[parent]
            n_popped = pop_counts[parent]
            while fallback != _NO_LINK and byte not in children[fallback]:
                fallback, n_popped = (
                    failure_links[fallback],
                    n_popped + pop_counts[fallback],
                )
            if fallback != _NO_LINK:
                failure_links[node], pop_counts[node] = (
                    children[fallback][byte],
                    n_popped,
                )
    return Automaton(children, failure_links, pop_counts)


def count_tokens(
    docs: DataFrame,
    automaton: Automaton,
    splitting: PreTokenizerConfig = PreTokenizerConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns without a shuffle.

    Words are whitespace-delimited and have no length limit. A word that cannot be tokenised counts
    as one token and is included in ``n_unknown``. All three counts are zero for null, empty and
    blank texts. Each input row produces one output row, including duplicates.
    """
    counts_schema = ", ".join(f"{name} BIGINT" for name in _OUTPUT_COLUMNS)
    count_udf = make_text_udf(
        partial(_count_slice, automaton, splitting), counts_schema
    )
    counts_df = docs.select(
        pack_row(docs, _OUTPUT_COLUMNS), count_udf(sanitize_text(text)).alias("counts")
    )
    return unpack_row(counts_df, "counts.*")


def _count_slice(
    automaton: Automaton, splitting: PreTokenizerConfig, texts: pa.Array
) -> pa.Array:
    words = split_words(splitting.apply(texts))
    unique_words = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    piece_counts = np.fromiter(map(automaton.count, unique_words), np.int64)
    counts = [
        words.counts,
        words.total(np.maximum(piece_counts, 1)),
        words.total(piece_counts == 0),
    ]
    return pa.StructArray.from_arrays(counts, _OUTPUT_COLUMNS)


def _parse_pre_tokenizer_config(tokenizer: dict) -> PreTokenizerConfig:
    def get_steps(stage: str) -> dict[str, dict]:
        stage_config = tokenizer[stage] or {"type": None}
        return {
            step["type"]: step
            for step in stage_config.get(stage.replace("_", "") + "s", [stage_config])
        }

    if tokenizer["model"]["type"] != "WordPiece":
        return PreTokenizerConfig()
    normalizers = get_steps("normalizer")
    bert = normalizers.get(
        "BertNormalizer", {"lowercase": False, "strip_accents": False}
    )
    bert_strips_accents = (
        bert["lowercase"] if bert["strip_accents"] is None else bert["strip_accents"]
    )
    return PreTokenizerConfig(
        bert["lowercase"] or "Lowercase" in normalizers,
        bert_strips_accents or "StripAccents" in normalizers,
        next(
            (
                _PUNCTUATION_PATTERNS[kind]
                for kind in get_steps("pre_tokenizer")
                if kind in _PUNCTUATION_PATTERNS
            ),
            None,
        ),
    )


def _parse_sentencepiece_vocab(data: bytes) -> list[bytes]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=data)
    pieces = []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        # Byte pieces have the form <0x41>, and U+2581 marks the start of a word.
        if model.is_byte(piece_id):
            pieces.append(bytes.fromhex(piece[3:5]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.append(piece.replace("\u2581", " ").encode())
    return pieces


def _normalize_wordpiece_vocab(
    pieces: Iterable[str], continuation_prefix: str
) -> list[bytes]:
    return [
        f" {piece}".removeprefix(f" {continuation_prefix}").encode() for piece in pieces
    ]
