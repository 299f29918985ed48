import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from mailquarry.llm import queries
from mailquarry.llm.token_counts import (
    build_automaton,
    count_tokens,
    parse_pieces,
    read_vocabulary,
)
from tests.llm.corpus import (
    documents,
    random_words,
    add_conflicting_columns,
    collect_without_conflicting_columns,
)
from tests.support import read_rows, rows


def count_greedy_pieces(word: bytes, pieces: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in pieces), 0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


def read_pieces(path: str) -> list[bytes]:
    return parse_pieces(path, Path(path).read_bytes())


def public_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(
    st.sets(st.from_regex(rb" ?[ab]{1,5}", fullmatch=True), max_size=25),
    st.sets(st.sampled_from([b" ", b"a", b"b"])),
    st.from_regex(rb"[ab]{1,25}", fullmatch=True),
)
@settings(max_examples=400, deadline=None, database=None)
def test_automaton_count_matches_greedy_reference(pieces, single_bytes, word):
    vocabulary = pieces | single_bytes
    assert build_automaton(vocabulary).count(word) == count_greedy_pieces(
        word, vocabulary
    )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    prefixes = {word[:size] for word in random_words(1, 300) for size in (1, 2, 4)} - {
        "p"
    }
    pieces = [
        "[UNK]",
        "é",
        *sorted(prefixes),
        *(f"##{prefix}" for prefix in sorted(prefixes)),
    ]
    tokenizer = Tokenizer(
        models.WordPiece({p: i for i, p in enumerate(pieces)}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(pieces), encoding="utf-8")
    loaded_pieces = read_pieces(str(tmp_path / "pieces.json"))
    assert loaded_pieces == read_pieces(str(tmp_path / "pieces.txt"))

    texts = [" ".join(random_words(seed, 200)) + " éa aé" for seed in range(5)]
    counts_df = count_tokens(documents(spark, *texts), build_automaton(loaded_pieces))
    ids_by_doc = [tokenizer.encode(text).ids for text in texts]
    expected = [(i, len(ids), ids.count(0)) for i, ids in enumerate(ids_by_doc)]
    assert rows(counts_df.select("doc_id", "n_tokens", "n_unknown")) == expected


@pytest.mark.parametrize(
    ("normalizer", "splitter"),
    [
        (normalizers.BertNormalizer(), pre_tokenizers.BertPreTokenizer()),
        (normalizers.Sequence([normalizers.Lowercase()]), pre_tokenizers.Whitespace()),
    ],
    ids=["bert", "sequence"],
)
def test_applies_case_and_punctuation_rules_from_wordpiece_file(
    spark, tmp_path, normalizer, splitter
):
    pieces = ["[UNK]", "hello", "world", "cafe", "##s", ",", "!", "$", "—"]
    tokenizer = Tokenizer(
        models.WordPiece({p: i for i, p in enumerate(pieces)}, unk_token="[UNK]")
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizer, splitter
    tokenizer.save(tokenizer_path := str(tmp_path / "pieces.json"))
    texts = ["hello, world!", "HELLO—Worlds!! $Cafés?"]
    counts_df = count_tokens(
        documents(spark, *texts), *read_vocabulary(spark, f"file:{tokenizer_path}")
    )
    ids_by_doc = [tokenizer.encode(text).ids for text in texts]
    expected = [(i, len(ids), ids.count(0)) for i, ids in enumerate(ids_by_doc)]
    assert rows(counts_df.select("doc_id", "n_tokens", "n_unknown")) == expected


def test_missing_vocabulary_raises_descriptive_error(spark, tiny_archive, monkeypatch):
    with pytest.raises(FileNotFoundError, match="nowhere.json"):
        read_vocabulary(spark, f"{tiny_archive}/nowhere.json")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="Set TOKENIZER_DIR"):
        queries.word_piece_counts(spark, tiny_archive)


def test_handles_edge_case_rows_and_worst_case_backtracking_input(spark):
    automaton = build_automaton([b" ", b"a", b"a" * 2000 + b"b"])
    docs = documents(
        spark, None, "", " \n", "a" * 1_000_000, "aa z", {"doc_id": 4, "text": "aa z"}
    )
    result_rows = collect_without_conflicting_columns(
        count_tokens(add_conflicting_columns(docs, "n_tokens"), automaton)
    )
    counts = sorted(
        (r["doc_id"], r["n_words"], r["n_tokens"], r["n_unknown"]) for r in result_rows
    )
    assert counts == [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 1, 1_000_001, 0),
        *[(4, 2, 4, 1)] * 2,
    ]
    assert rows(count_tokens(documents(spark), automaton)) == []


def test_byte_level_tiktoken_and_json_files_yield_same_pieces():
    tiktoken_pieces, json_pieces = (
        read_pieces(public_vocabulary_path(f"byte_bpe_50k.{ext}"))
        for ext in ("tiktoken", "json")
    )
    assert set(json_pieces) == set(tiktoken_pieces)
    with pytest.raises(ValueError, match="starts of words"):
        read_pieces(public_vocabulary_path("word_bpe_49k.json"))


def test_word_piece_counts_query_matches_brute_force(spark, tiny_archive):
    pieces = set(read_pieces(public_vocabulary_path("byte_bpe_50k.tiktoken")))
    words_by_doc = {
        row["doc_id"]: row["text"].split()
        for row in read_rows(tiny_archive, "documents")
    }
    assert rows(queries.word_piece_counts(spark, tiny_archive)) == [
        (
            doc_id,
            len(words),
            sum(count_greedy_pieces(word.encode(), pieces) for word in words),
            0,
        )
        for doc_id, words in sorted(words_by_doc.items())
    ]


def test_sentencepiece_model_uses_byte_fallback():
    pieces = read_pieces(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    automaton = build_automaton(pieces)
    assert len(pieces) == 32_000 - 3 and b"<s>" not in pieces
    assert automaton.count(b"the") == 1
    assert automaton.count("the\U0010fffd".encode()) == 1 + 4
