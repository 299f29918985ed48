"""Queries prune unused columns and push predicates down to the Parquet scan."""

import re

import pytest

from mailquarry.queries import folders, prose, senders, timeline
from tests.support import final_plan, logical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (senders.top_senders, {"sender"}),
        (timeline.mail_by_hour_of_week, {"date_utc_epoch"}),
        (folders.folder_count_histogram, {"mail_fields"}),
        (
            senders.mail_with_owner,
            {"uuid", "sender", "mail_fields", "user_name", "address"},
        ),
        (
            timeline.local_hour_of_week,
            {"date_utc_epoch", "mail_fields", "user_name", "time_zone"},
        ),
    ],
)
def test_unused_columns_are_pruned(
    spark, tiny_archive, as_on_a_cluster, query, columns
):
    schemas = re.findall(r"ReadSchema: (.*)", final_plan(query(spark, tiny_archive)))
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


def test_json_line_is_parsed_once(spark, tiny_archive):
    assert (
        logical_plan(prose.author_sentences_json(spark, tiny_archive)).count(
            "from_json("
        )
        == 1
    )
