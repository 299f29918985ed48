"""Token counts use a dedicated bucket size and are stored without a second deduplication pass."""

from mailquarry.jobs import index
from mailquarry.operators import tfidf, versions
from mailquarry.sources.tables import MAIL_SCHEMA
from tests import brute_force
from tests.support import assert_same_rows, rows, write_parquet
from tests.test_scores_in_place import make_synthetic_mail


def test_token_counts_are_written_directly_to_small_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tfidf, "COUNTS_BUCKET_BYTES", 4000)
    monkeypatch.delattr(versions, "from_archive")
    records = make_synthetic_mail()
    scores_path = str(tmp_path / "scores")
    mail_path = write_parquet(tmp_path / "mail", MAIL_SCHEMA, records)
    index.build_index(spark, mail_path, str(tmp_path / "counts"), scores_path)
    (base_dir,) = (tmp_path / "counts").iterdir()
    assert int(base_dir.name.rpartition("-")[2]) > 1
    reference = brute_force.TfidfIndex(records[:-1], tfidf.STOP_WORDS)
    expected = [
        (uuid, *entry)
        for uuid, term_scores in reference.scores.items()
        for entry in term_scores.items()
    ]
    assert_same_rows(rows(index.read_scores(spark, scores_path)), expected)
