import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailquarry.llm import direct_codes, queries, token_ids
from mailquarry.llm.token_files import (
    find_segments,
    read_documents,
    read_spans,
    write_token_files,
)
from mailquarry.llm.token_ids import Encoding
from tests.llm.corpus import documents, random_words, add_conflicting_columns
from tests.support import make_df, read_rows, rows

WORDS, BYTES = (
    Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKENIZER, END = Tokenizer.from_str(WORDS), 2
WORD_ENCODING = Encoding(WORDS, END, by_words=True)
ENCODE = WORD_ENCODING.encoder()
EDGE_CASE_FRAGMENTS = [
    *"aJzÉßÿ×İΣ中😀1.,!?'<-_ \t\n\r\x0b\x0c\x1c\x00\x85\u00a0\u2028\u200b\u0301\u030c\u0338",
    *("'s", "'LL", "word", "<|endoftext|>"),
]


def plain_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


def make_tracked_direct_code(
    values,
) -> tuple[direct_codes.DirectAccessCode, list[int], int]:
    """Return a direct-access code at byte offset 3, a log of its read sizes, and its encoded size."""
    data = b"pad" + b"".join(direct_codes.encode(np.array(values, np.uint32)))
    read_sizes = []

    def read(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return data[offset : offset + size]

    return direct_codes.DirectAccessCode(read, 3), read_sizes, len(data) - 3


@given(st.integers(0, 1600), st.integers(0, 32), st.randoms(use_true_random=True))
@settings(max_examples=150, deadline=None, database=None)
def test_direct_access_code_round_trips_any_range(count, max_bits, rng):
    values = [
        rng.getrandbits(int(max_bits * rng.random() ** 3 + 0.5)) for _ in range(count)
    ]
    code, _, _ = make_tracked_direct_code(values)
    start, stop = sorted(rng.choices(range(count + 1), k=2))
    assert code.numbers(start, stop).tolist() == values[start:stop]
    assert code.numbers(0, len(code)).tolist() == values


def test_single_token_lookup_reads_few_bytes():
    values = np.random.default_rng(1).zipf(1.3, 1_000_000).clip(max=2**32 - 1)
    code, read_sizes, encoded_size = make_tracked_direct_code(values)
    assert encoded_size < 1.25 * len(values)
    for index in (0, 511, 512, int(values.argmax()), len(values) - 1):
        read_sizes.clear()
        assert code.numbers(index, index + 1).tolist() == [values[index]]
        assert sum(read_sizes) < 1000
    with pytest.raises(IndexError):
        code.numbers(5, len(values) + 1)


def test_optimized_chunk_widths_minimize_encoded_size():
    counts_by_bit = [1000, 990, 700, 300, 290, 100, 20, 19, 3]

    def count_encoded_bits(splits: tuple) -> float:
        levels = itertools.pairwise((0, *splits, len(counts_by_bit)))
        return sum(
            counts_by_bit[low] * (high - low + 1.0625 * (high in splits))
            for low, high in levels
        )

    all_splits = [
        splits for n in range(9) for splits in itertools.combinations(range(1, 9), n)
    ]
    chosen_splits = tuple(
        itertools.accumulate(direct_codes.optimize_chunk_widths(counts_by_bit))
    )[:-1]
    assert chosen_splits and count_encoded_bits(chosen_splits) == min(
        map(count_encoded_bits, all_splits)
    )


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODE(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_encoding_matches_tokenizer_across_alphabets(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 1000)
    latin1_pairs = " ".join(chr(a) + chr(b) for a in range(256) for b in range(256))
    non_latin1_text = " ".join(
        f"{c} {c}{c} A{c} {c}e. e{c}'S" for c in map(chr, range(256, 0x600))
    )
    for text in (latin1_pairs, non_latin1_text):
        assert ENCODE(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, tmp_path):
    with pytest.raises(ValueError, match="not those of its words"):
        Encoding(BYTES, END, by_words=True)
    text = "Two  spaces\nand a line."
    byte_tokenizer = Tokenizer.from_str(BYTES)
    expected = plain_ids(text, byte_tokenizer)
    byte_tokenizer.enable_truncation(3)
    encoding = Encoding(byte_tokenizer.to_str(), END)
    segments = write_token_files(documents(spark, text), encoding, str(tmp_path))
    assert rows(read_documents(segments)) == [(0, 0, len(expected), expected)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write token files for edge-case documents and return their directory and the expected rows."""
    texts = [
        None,
        "",
        " \n",
        " ".join(random_words(1, 30_000)),
        "a" * 5000,
        "".join(EDGE_CASE_FRAGMENTS),
    ]
    texts += [" ".join(random_words(seed, seed)) for seed in range(60)]
    records = [(7 * key - 20, text) for key, text in enumerate(texts)]
    records += [(2**62, "repeated")] * 40 + [(None, "no key")] * 2
    shuffled = random.Random(1).sample(records, len(records))
    docs = documents(spark, *({"doc_id": key, "text": text} for key, text in shuffled))
    token_dir = str(tmp_path_factory.mktemp("token files"))
    write_token_files(documents(spark, "an earlier run"), WORD_ENCODING, token_dir)
    write_token_files(
        add_conflicting_columns(docs, "origin"),
        WORD_ENCODING,
        token_dir,
        segment_tokens=300,
    )
    ids_by_doc = [plain_ids(text) for _, text in records]
    offsets = itertools.accumulate(map(len, ids_by_doc), initial=0)
    return token_dir, [
        (key, offset, len(ids), ids)
        for (key, _), offset, ids in zip(records, offsets, ids_by_doc)
    ]


def test_edge_case_documents_round_trip_in_key_order(spark, stored):
    token_dir, expected = stored
    segments = find_segments(spark, token_dir)
    assert segments.count() > 2 * segments.select("file").distinct().count() > 2
    assert sorted(rows(read_documents(segments)), key=lambda row: row[1]) == expected


def test_spans_are_read_across_documents_segments_and_files(
    spark, stored, as_on_a_cluster
):
    token_dir, expected = stored
    stream = [token for *_, ids in expected for token in ids]
    spans = [
        (start, length) for start in range(0, len(stream), 997) for length in (1, 700)
    ]
    spans += [(0, len(stream)), (-5, 7), (len(stream) - 1, 2**63 - 1)]
    invalid_spans = [(len(stream), 1), (-9, 9), (3, 0), (3, -1), (None, 1), (1, None)]
    requests_df = make_df(
        spark, "start BIGINT, length BIGINT", spans + spans[:3] + invalid_spans
    )
    result_df = read_spans(
        add_conflicting_columns(requests_df, "file", "ids"),
        find_segments(spark, token_dir),
    )
    assert rows(result_df) == sorted(
        (offset, n, stream[max(offset, 0) : offset + n]) for offset, n in spans
    )


def test_empty_input_writes_no_token_files_and_truncated_file_raises(spark, tmp_path):
    empty_segments = write_token_files(documents(spark), WORD_ENCODING, str(tmp_path))
    assert rows(read_documents(empty_segments)) == [] and not list(
        tmp_path.glob("*.tokens")
    )
    segments = write_token_files(
        documents(spark, random_words(1, 99)), WORD_ENCODING, str(tmp_path)
    )
    (file,) = tmp_path.glob("*.tokens")
    # Drop the last byte to simulate a truncated file.
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match=f"{file.name} is cut off"):
        read_documents(segments).collect()


def test_round_trip_query_matches_tokenizer(spark, tiny_archive):
    expected, offset = [], 0
    for row in sorted(
        read_rows(tiny_archive, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(plain_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(queries.token_file_round_trip(spark, tiny_archive)) == expected
