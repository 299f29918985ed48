"""Load, export, merge and reload jobs are lossless and safe to rerun."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, map_entries, sort_array, to_json

from mailquarry.jobs import archive, authors, index
from mailquarry.queries import records
from mailquarry.queries.parameters import AUTHOR, AUTHOR_PREFIX, SIGNATURE
from mailquarry.sources import store
from mailquarry.sources.avro import AVRO_FORMAT, write_avro_mail
from mailquarry.sources.json_lines import parse_json_mail
from mailquarry.sources.mail import read_mail
from mailquarry.sources.tables import SCHEMAS, MissingFieldsError, table_location
from mailquarry.sources.text_export import read_mail_text
from tests import awkward
from tests.support import assert_same_rows, final_plan, make_df, rows, write_parquet


@pytest.fixture
def mail_location(awkward_archive):
    return table_location(awkward_archive, "mail_records")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def collect_full_rows(df):
    fields_json = to_json(sort_array(map_entries("mail_fields")))
    return rows(df.withColumn("mail_fields", fields_json))


def simulate_failed_publish(spark, location):
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "assert_true(id < 90) IS NULL AS ok"
    )
    with pytest.raises(Exception, match="is not true"):
        store.publish(failing_df, location)


def simulate_failed_merge(table, arrivals_location):
    """Simulate a merge that is killed just before writing its _SUCCESS marker."""
    uncommitted_df = table.spark.read.parquet(arrivals_location).withColumn(
        "uuid", lit("never stored")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(table), "_compact", lambda self: None)
        (Path(table.add(uncommitted_df)) / "_SUCCESS").unlink()


def test_failed_publish_keeps_previous_version_current(spark, output):
    simulate_failed_publish(spark, output)
    with pytest.raises(FileNotFoundError):
        store.load(spark, output)

    first_version = store.publish(spark.range(2), output)
    simulate_failed_publish(spark, output)
    assert rows(store.load(spark, output)) == [(0,), (1,)]

    latest_version = store.publish(spark.range(5, 6), output)
    assert rows(store.load(spark, output)) == [(5,)]
    superseded = store.superseded_versions(spark, output)
    assert (
        len(superseded) == 3
        and first_version in superseded
        and latest_version not in superseded
    )


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    store.publish(spark.range(1), str(tmp_path))
    store.publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_avro_round_trip_and_rerun(spark, mail_location, tmp_path, output):
    mail = read_mail(spark, mail_location)
    input_dir = str(tmp_path / "delivered")
    write_avro_mail(mail.repartition(3), input_dir)
    for _ in range(2):
        assert archive.load_avro(spark, input_dir, output) == mail.count()
    assert collect_full_rows(read_mail(spark, output)) == collect_full_rows(mail)

    avro_sentences = authors.sentences_from_records(spark, input_dir, AUTHOR, SIGNATURE)
    assert rows(avro_sentences) == rows(
        authors.sentences_from_records(spark, output, AUTHOR, SIGNATURE)
    )


def test_avro_files_with_missing_fields_are_rejected(
    spark, mail_location, tmp_path, output
):
    valid_dir = str(tmp_path / "good")
    invalid_dir = str(tmp_path / "bad")
    write_avro_mail(read_mail(spark, mail_location), valid_dir)
    incomplete_df = spark.read.format(AVRO_FORMAT).load(valid_dir).drop("body", "from")
    incomplete_df.write.format(AVRO_FORMAT).save(invalid_dir)
    with pytest.raises(MissingFieldsError, match="from, body"):
        archive.load_avro(spark, invalid_dir, output)

    (Path(valid_dir) / "zz-last.avro").write_bytes(
        next(Path(invalid_dir).glob("*.avro")).read_bytes()
    )
    with pytest.raises(Exception, match="missing required field|lack the fields"):
        archive.load_avro(spark, valid_dir, output)
    assert store.current_version(spark, output) is None


def test_parquet_mail_with_missing_columns_is_rejected(spark, tmp_path):
    location = write_parquet(
        tmp_path / "mail.parquet", "uuid STRING, body STRING", [("a", "b")]
    )
    with pytest.raises(MissingFieldsError, match="sender"):
        read_mail(spark, location)


@pytest.mark.parametrize("read", [authors.read_model, index.read_scores])
def test_model_and_score_readers_reject_wrong_schema(spark, mail_location, read):
    with pytest.raises(MissingFieldsError):
        read(spark, mail_location)


def test_gzipped_json_load_quarantines_malformed_lines(spark, tmp_path, output):
    # Synthetic lines, some deliberately malformed.
    valid_line = json.dumps(
        {"headers": {"From": AUTHOR}, "payload": "Thé end is near.\nUlvan"}
    )
    invalid_lines = [valid_line[:-3], valid_line + " trailing", "[1]", "not\rJSON"]
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    (input_dir / "a.json.gz").write_bytes(
        gzip.compress("\n".join([valid_line, "", " ", *invalid_lines]).encode())
    )
    (input_dir / "b.json.gz").write_bytes(
        gzip.compress(f"{valid_line}\r\n{{}}\n".encode())
    )

    for _ in range(2):
        assert archive.load_json(spark, str(input_dir), output) == (3, 4)
    expected = [(AUTHOR, "Thé end is near.\nUlvan")] * 2 + [(None, None)]
    assert rows(archive.read_json_records(spark, output)) == expected
    assert rows(archive.read_json_quarantine(spark, output)) == [
        (line,) for line in sorted(invalid_lines)
    ]

    sentences = rows(
        authors.sentences_from_json(spark, str(input_dir), AUTHOR_PREFIX, SIGNATURE)
    )
    assert [row[1:] for row in sentences] == [(1, "Thé end is near. ")] * 2
    assert sentences[0][0] != sentences[1][0]


def test_json_parser_accepts_duplicate_keys_and_mistyped_fields(spark):
    lines = [
        '{"payload": "a", "payload": "b"}',
        '{"headers": "text", "payload": "c", "seal": "x"}',
    ]
    parsed = parse_json_mail(
        make_df(spark, SCHEMAS["mail_json"], list(enumerate(lines)))
    )
    assert rows(parsed.select("ok", "sender", "body")) == [
        (True, None, "b"),
        (True, None, "c"),
    ]


def test_text_export_is_lossless_with_one_line_per_record(spark, mail_location, output):
    mail = read_mail(spark, mail_location).select(
        "uuid", "sender", "date_utc_epoch", "body"
    )
    archive.export_text(spark, mail_location, output)
    export_dir = Path(archive.export_text(spark, mail_location, output))

    content = b"".join(path.read_bytes() for path in export_dir.glob("part-*"))
    assert b"\r" not in content and content.count(b"\n") == mail.count()
    assert rows(read_mail_text(spark, output).drop("line")) == rows(mail)


def test_text_export_matches_source_archive(spark, small_archive):
    exported = records.export_mail_text(spark, small_archive).drop("line")
    mail = read_mail(spark, table_location(small_archive, "mail_records"))
    assert rows(exported) == rows(mail.select(*exported.columns))


def test_folder_report_writes_single_file(spark, mail_location, output):
    (report,) = Path(archive.report_folder_totals(spark, mail_location, output)).glob(
        "part-*"
    )
    assert json.loads(report.read_text()) == {
        "min_folders": 1,
        "max_folders": 3,
        "total_folders": 8,
        "total_users": 4,
        "avg_folders": 2.0,
    }


@pytest.fixture
def portions(spark, tmp_path):
    """Return two batch files of edge-case arrivals, newer versions mostly first, then the first again."""
    arrivals = awkward.TABLES["mail_arrivals"]
    first_batch = write_parquet(
        tmp_path / "1.parquet", SCHEMAS["mail_arrivals"], arrivals[::2]
    )
    second_batch = write_parquet(
        tmp_path / "2.parquet", SCHEMAS["mail_arrivals"], arrivals[1::2]
    )
    return [first_batch, second_batch, first_batch]


def test_incremental_merge_matches_bulk_merge(
    spark, awkward_archive, portions, tmp_path
):
    mail_path = table_location(awkward_archive, "mail_records")
    bulk_path = str(tmp_path / "at_once")
    incremental_path = str(tmp_path / "stepwise")
    archive.store_archive(spark, mail_path, bulk_path)
    archive.merge_arrivals(
        spark, table_location(awkward_archive, "mail_arrivals"), bulk_path
    )

    archive.store_archive(spark, mail_path, incremental_path)
    simulate_failed_merge(archive.open_archive(spark, incremental_path), portions[0])
    for batch in portions:
        archive.merge_arrivals(spark, batch, incremental_path)
    merged = [
        archive.open_archive(spark, location).latest()
        for location in (incremental_path, bulk_path)
    ]
    assert collect_full_rows(merged[0]) == collect_full_rows(merged[1])


def test_incremental_index_refresh_matches_full_rebuild(
    spark, mail_location, portions, tmp_path, as_on_a_cluster
):
    counts_path, refreshed_path, merged_path, rebuilt_path = (
        str(tmp_path / name) for name in "abcd"
    )
    index.build_index(spark, mail_location, counts_path, refreshed_path)
    assert (
        index.read_scores(spark, refreshed_path).filter("term = 'brandnew'").isEmpty()
    )
    simulate_failed_merge(archive.open_archive(spark, counts_path), portions[0])
    archive.store_archive(spark, mail_location, merged_path)
    for batch in portions:
        index.refresh_index(spark, batch, counts_path, refreshed_path)
        archive.merge_arrivals(spark, batch, merged_path)

    index.build_scores(spark, merged_path, rebuilt_path)
    scores = [
        rows(index.read_scores(spark, location))
        for location in (refreshed_path, rebuilt_path)
    ]
    assert_same_rows(*scores)
    assert rows(
        index.search_scores(spark, refreshed_path, ["brandnew"]).select("uuid")
    ) == [
        ("d",),
        ("n2",),
    ]


def test_digest_reports_hit_count_and_time_span(spark, mail_location):
    span = index.build_first_day_digest(
        spark, mail_location, ["investigation", "fbi"]
    ).span
    first_hit = awkward.NEW_YEAR_2018
    assert (span.hits, span.first_hit, span.last_hit) == (
        3,
        first_hit,
        first_hit + 28 * awkward.HOUR,
    )


def test_read_owner_model_uses_predicate_pushdown(spark, awkward_archive, output):
    mail_path, owners_path = (
        table_location(awkward_archive, t) for t in ("mail_records", "mailbox_owners")
    )
    authors.train_owners(spark, mail_path, owners_path, output)
    model = authors.read_owner_model(spark, output, "bob")
    assert "EqualTo(user_name,bob)" in final_plan(model)
    assert ("", "", "Short", 1) in rows(model)
    assert rows(model) == rows(authors.read_owner_model(spark, output, "twin"))
