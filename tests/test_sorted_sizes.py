"""Each output file's sort task has a bounded input size, regardless of compression ratio."""

from pathlib import Path

import pyarrow.parquet as pq

from mailquarry.jobs import archive
from mailquarry.sources.tables import MAIL_SCHEMA, SCHEMAS
from tests.support import write_parquet

FILE_BYTES = 100_000
# Synthetic mail: 400 messages with the same 2 KB body.
SAME_BODY_RECORDS = [
    {"uuid": f"m{n}", "date_utc_epoch": n, "body": "memo " * 400} for n in range(400)
]


def assert_balanced_files(
    output_dir: str, expected_count: int, file_bytes: int = FILE_BYTES
) -> None:
    tables = [pq.read_table(path) for path in Path(output_dir).glob("*.parquet")]
    assert sum(map(len, tables)) == expected_count
    assert max(table.nbytes for table in tables) < 1.5 * file_bytes


def test_store_by_time_splits_files_by_decoded_size(spark, tmp_path):
    mail_path = write_parquet(tmp_path / "mail", MAIL_SCHEMA, SAME_BODY_RECORDS)
    assert_balanced_files(
        archive.store_by_time(spark, mail_path, str(tmp_path / "out"), FILE_BYTES), 400
    )


def test_store_by_time_balances_files_with_skewed_message_sizes(spark, tmp_path):
    short_records = [
        {"uuid": f"n{n}", "date_utc_epoch": 400 + n if n % 9 else None, "body": "ok"}
        for n in range(4000)
    ]
    mail_path = write_parquet(
        tmp_path / "mail", MAIL_SCHEMA, SAME_BODY_RECORDS + short_records
    )
    output_dir = archive.store_by_time(
        spark, mail_path, str(tmp_path / "out"), FILE_BYTES
    )
    assert_balanced_files(output_dir, 4400)

    def sort_key(row: dict) -> tuple:
        return (
            row["date_utc_epoch"] is not None,
            row["date_utc_epoch"] or 0,
            row["uuid"],
        )

    parts = (
        pq.read_table(path).to_pylist()
        for path in sorted(Path(output_dir).glob("*.parquet"))
    )
    stored_keys = [sort_key(row) for part in parts for row in part]
    assert stored_keys == sorted(map(sort_key, SAME_BODY_RECORDS + short_records))


def test_unified_mail_is_sorted_in_bounded_partitions(spark, tmp_path):
    mail_path = write_parquet(tmp_path / "mail", MAIL_SCHEMA, SAME_BODY_RECORDS * 2)
    json_lines = [(1, '{"headers": {"Message-ID": "j1"}, "payload": "memo"}')]
    lines_path = write_parquet(
        tmp_path / "lines.parquet", SCHEMAS["mail_json"], json_lines
    )
    assert_balanced_files(
        archive.unify_mail(
            spark, mail_path, lines_path, str(tmp_path / "out"), FILE_BYTES
        ),
        401,
    )
