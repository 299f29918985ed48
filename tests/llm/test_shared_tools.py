import os
import pickle
import subprocess
import sys

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from mailquarry.llm import batches, minhash, words

TEXTS = st.lists(st.text("abÉé1 \n\t\u00a0,-😀", max_size=30), min_size=1, max_size=6)


def to_word_lists(tokenized: words.TokenizedTexts) -> list[list[str]]:
    return words.to_list_array(
        tokenized.vocabulary.take(tokenized.ids), tokenized.bounds
    ).to_pylist()


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_term_splitting_match_python_reference(texts):
    column = pa.array(["skipped", *texts]).slice(1)
    assert to_word_lists(words.split_words(column)) == [text.split() for text in texts]
    assert to_word_lists(words.split_terms(column)) == [
        regex.findall(r"[\pL\pN]+", t) for t in texts
    ]


@given(
    st.lists(st.text("aé😀 \t\n\v\f\r\x08\x0e\x1f\x85\u00a0", max_size=30), max_size=6)
)
@settings(deadline=None, database=None)
def test_word_counts_match_ascii_whitespace_split(texts):
    counts = words.count_ascii_words(pa.array(["skipped", *texts]).slice(1))
    assert counts.to_pylist() == [len(text.encode().split()) for text in texts]


def test_batch_slices_are_size_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    texts = ["x" * size for size in (0, 500, 30, 30, 30, 30, 99, 1)]
    slices = [
        batch["text"].to_pylist()
        for batch in batches.slice_text_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == sorted(texts, key=len)
    assert all(len("".join(slice_texts[1:])) < 100 for slice_texts in slices)


def test_aligned_batches_do_not_split_groups():
    input_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3], [4])
    ]
    aligned_keys = [
        batch["key"].to_pylist()
        for batch in batches.align_batches_to_groups(input_batches, ["key"])
    ]
    assert aligned_keys == [[1, 1], [2, 2, 2], [3], [4]]


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (minhash.shingle_sets, pa.array(["one two three"]))
    )
    script = (
        "import pickle, sys; sys.modules['mailquarry'] = None;"
        "f, x = pickle.load(sys.stdin.buffer); pickle.dump(f(x, 2), sys.stdout.buffer)"
    )
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        stdout=subprocess.PIPE,
        cwd=tmp_path,
        env=os.environ | {"PYTHONHASHSEED": "7"},
        check=True,
    )
    np.testing.assert_equal(
        pickle.loads(result.stdout),
        minhash.shingle_sets(pa.array(["one two three"]), 2),
    )
