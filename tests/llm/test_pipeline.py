import pytest

import corpus_pipeline
from mailquarry.llm import stages
from mailquarry.llm.batches import small_batches
from mailquarry.llm.tables import SCHEMAS, read_corpus
from mailquarry.plans.checkpoints import materialize
from tests.llm.corpus import (
    random_words,
    add_conflicting_columns,
    collect_without_conflicting_columns,
)
from tests.support import rows, write_parquet

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_corpus(corpus_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(corpus_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list[list[dict]]:
    """Return each stage's output rows. IDs below 40 are clean; IDs 100 to 139 are low quality."""
    benchmark_words = random_words(500, 30)
    texts = {i: random_words(i, 80) for i in range(40)}
    texts |= {
        i: [f"{word.upper()}!!" for word in random_words(i, 80)]
        for i in range(100, 140)
    }
    texts |= {
        50: texts[1],
        51: texts[2] + ["more"],
        60: random_words(60, 50) + benchmark_words[15:] + benchmark_words[:15],
        # This token is a fake credential.
        70: random_words(70, 80) + ["token=abcdefgh12345678"],
        80: random_words(80, 100_000),
        None: random_words(90, 80),
    }
    docs = [
        (i, " ".join(words), "en" if i else None, f"src{i % 6}" if i else None)
        for i, words in texts.items()
    ]
    null_id_docs = [
        (None, " ".join(words))
        for words in (texts[4], random_words(61, 50) + benchmark_words)
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*docs, docs[3], *null_id_docs, (91, None), (92, "")],
        labels=[(i, int(i < 100)) for i in [*texts, 91, 92] if i is not None],
        benchmark=[(0, " ".join(benchmark_words)), (None, None)],
    )
    df = add_conflicting_columns(read_corpus(spark, corpus_dir, "documents"), "score")
    results = []
    columns = df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = materialize(stage(spark, df, corpus_dir))
        results.append(collect_without_conflicting_columns(df))
    return results


def test_each_stage_removes_only_expected_rows(outputs):
    clean_ids = [-1, *range(40), 70, 80, 91]
    ids_by_stage = [
        sorted(-1 if row["doc_id"] is None else row["doc_id"] for row in output)
        for output in outputs
    ]
    assert ids_by_stage[0] == sorted([*clean_ids, -1, -1, 3, 50, 51, 60, 92])
    assert ids_by_stage[1] == sorted([*clean_ids, -1, 60])
    assert ids_by_stage[2] == ids_by_stage[3] == clean_ids


def test_redaction_changes_only_row_with_secret(outputs):
    (changed,) = (row for row in outputs[3] if row not in outputs[2])
    assert changed["text"].endswith(" token=[REDACTED]")
    assert changed["n_chars"] == len(changed["text"])


def test_mix_samples_upstream_rows_across_epochs(outputs):
    added_columns = ("domain", "n_tokens", "epoch", "shuffle_key")
    assert {row["epoch"] for row in outputs[4]} == {0, 1}
    for row in outputs[4]:
        assert {
            name: value for name, value in row.items() if name not in added_columns
        } in outputs[3]
        assert row["n_tokens"] == len(row["text"].split())


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    with small_batches(spark):
        original_batch_bytes = spark.conf.get(BATCH_BYTES_CONF)
        assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
        assert spark.conf.get(BATCH_BYTES_CONF) == original_batch_bytes


@pytest.mark.parametrize("given, expected", [("64m", 2 << 20), ("64k", 64 << 10)])
def test_stage_lowers_batch_size_but_never_raises_it(spark, given, expected):
    with small_batches(spark):
        spark.conf.set(BATCH_BYTES_CONF, given)
        stages.blank_out_secrets(
            spark, spark.createDataFrame([], SCHEMAS["documents"]), ""
        )
        assert spark.conf.get(BATCH_BYTES_CONF) == str(expected)
