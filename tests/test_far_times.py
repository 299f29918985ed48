"""Tests for epoch times about 317,000 years from 1970, which fit DATE but overflow TIMESTAMP."""

from datetime import datetime

import pytest
from pyspark.sql.functions import unix_date

from mailquarry.operators.timeline import calendar_fields
from mailquarry.queries import index, sketches, streams, timeline
from mailquarry.sources.tables import read_table
from tests.awkward import DAY, HOUR
from tests.support import rows, write_archive

# Monday, 9 July 2018 at 03:00 UTC, shifted by whole 400-year Gregorian cycles.
CYCLES = (-792, 792)
DAYS = [17_721 + cycles * 146_097 for cycles in CYCLES]
YEARS = [2018 + cycles * 400 for cycles in CYCLES]
TIMES = [days * DAY + 3 * HOUR for days in DAYS]


@pytest.fixture(scope="module")
def far(spark, tmp_path_factory):
    records = [
        {"uuid": word, "date_utc_epoch": epoch_ms, "body": word}
        for word, epoch_ms in zip(("ancient", "future"), TIMES)
    ]
    arrived_at = datetime(2019, 10, 1)
    arrivals = [
        {"arrival_id": i, "arrived_at": arrived_at, **row}
        for i, row in enumerate(records)
    ]
    archive_dir = tmp_path_factory.mktemp("far")
    return write_archive(archive_dir, mail_records=records * 2, mail_arrivals=arrivals)


def rows_with_epoch_days(df, date_col):
    """Collect distinct rows with `date_col` as epoch days, as the dates exceed Python's range."""
    return rows(df.withColumn(date_col, unix_date(date_col)).distinct())


def test_calendar_fields_in_utc_and_daylight_saving_time(spark, far):
    assert rows_with_epoch_days(
        timeline.calendar_fields(spark, far).drop("uuid"), "sent_on"
    ) == [(days, "Monday", 3, year, 28, year, 190) for days, year in zip(DAYS, YEARS)]
    local_time_df = calendar_fields(
        read_table(spark, far, "mail_records"), "America/Chicago"
    )
    assert rows_with_epoch_days(
        local_time_df.select("sent_on", "day_name", "hour_of_day"), "sent_on"
    ) == [
        (DAYS[0] - 1, "Sunday", 21),
        (DAYS[1] - 1, "Sunday", 22),
    ]


def test_monday_and_monthly_aggregates_group_extreme_dates_separately(spark, far):
    assert rows_with_epoch_days(timeline.monday_series(spark, far), "sent_on") == [
        (days, year, 28, 2, 100) for days, year in zip(DAYS, YEARS)
    ]
    assert rows_with_epoch_days(
        sketches.approx_monthly_vocabulary(spark, far), "month_start"
    ) == [
        (DAYS[0] - 8, 2, 1, 1),
        (DAYS[1] - 8, 2, 1, 2),
    ]
    assert rows_with_epoch_days(
        index.keyword_first_seen(spark, far).drop("term"), "peak_month"
    ) == [(1, epoch_ms, epoch_ms, days - 8, 1) for epoch_ms, days in zip(TIMES, DAYS)]


def test_stream_daily_volume_handles_extreme_dates(spark, far):
    assert rows_with_epoch_days(streams.stream_daily_volume(spark, far), "sent_on") == [
        (DAYS[0], "Monday", 1, 1),
        (DAYS[1], "Monday", 1, 0),
    ]
