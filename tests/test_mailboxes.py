"""Tests for statistics, folders, senders and time profiles, using handwritten rows."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from mailquarry.operators import folders, owners, senders, statistics, timeline, words
from tests.support import assert_same_rows, make_df, make_mail_df, rows


def counts(spark, *values):
    return make_df(spark, "x LONG", [(value,) for value in values])


def make_dated_record(*datetime_args) -> dict:
    return {
        "date_utc_epoch": int(
            datetime(*datetime_args, tzinfo=timezone.utc).timestamp() * 1000
        )
    }


def make_folder_record(user, folder, **extra_fields) -> dict:
    return {"mail_fields": {"UserName": user, "FolderName": folder}, **extra_fields}


def test_summary_uses_population_stddev(spark):
    summary_df = statistics.summarize(counts(spark, 2, 4, 4, 4, 5, 5, 7, 9, None), "x")
    assert_same_rows(rows(summary_df), [(8, 5.0, 2.0, 2, 9)])


def test_outlier_threshold_is_inclusive(spark):
    df = counts(spark, *[1, 1, 1, 1, 4] * 7).repartition(5)
    assert set(rows(statistics.flag_outliers(df, "x"))) == {(1, False), (4, True)}


def test_trimming_constant_column_removes_all_rows(spark):
    assert rows(statistics.summarize_trimmed(counts(spark, 3, 3), "x")) == [
        ("all", 2, 3.0, 0.0, 3, 3),
        ("trimmed", 0, None, None, None, None),
    ]


def test_histogram_keeps_empty_buckets_and_includes_max_in_last_bucket(spark):
    buckets = rows(statistics.histogram(counts(spark, 2, 4, 4, 4, 5, 5, 7, 9), "x", 7))
    assert [n for *_, n in buckets] == [1, 0, 3, 2, 0, 1, 1]
    assert buckets[-1] == (6, 8.0, 9.0, 1)


def test_histogram_handles_constant_and_all_null_columns(spark):
    assert rows(statistics.histogram(counts(spark, 2, 2), "x", 4)) == [(0, 2.0, 2.0, 2)]
    assert rows(statistics.histogram(counts(spark, None), "x", 4)) == []


def test_distribution_fits_require_sufficient_variance(spark):
    groups = {"constant": [2, 2], "equal": [2, 6], "wide": [1, 9]}
    df = make_df(
        spark, "key STRING, x LONG", [(k, x) for k, xs in groups.items() for x in xs]
    )
    assert_same_rows(
        rows(statistics.fit_count_distributions(df, ["key"], "x")),
        [
            ("constant", 2, 2.0, 0.0, None, None, None, None),
            ("equal", 2, 4.0, 4.0, 4.0, 1.0, None, None),
            ("wide", 2, 5.0, 16.0, 25 / 16, 16 / 5, 25 / 11, 5 / 16),
        ],
    )


def test_filters_users_by_folder_count(spark):
    mail_df = make_mail_df(
        spark,
        make_folder_record("a", "y"),
        make_folder_record("a", "x"),
        make_folder_record("b", "x"),
        make_folder_record("c", None),
    )
    user_folders_df = folders.user_folders(mail_df)
    folder_counts_df = folders.count_folders_per_user(user_folders_df)
    assert rows(folders.users_with_folder_count(folder_counts_df, 1)) == [("b", 1)]
    top_users_df = folders.users_with_folder_count(folder_counts_df)
    assert rows(folders.list_folders(user_folders_df, top_users_df)) == [
        ("a", "x", 2, 1),
        ("a", "y", 2, 2),
    ]


def test_large_folder_listing_is_sorted_across_partitions(spark, as_on_a_cluster):
    timestamps = [None if i % 50 == 0 else i * 7919 % 400 for i in range(1, 1001)]
    mail_df = make_mail_df(
        spark, *(make_folder_record("a", "big", date_utc_epoch=ts) for ts in timestamps)
    )
    sorted_by_time = sorted(
        (ts is None, ts, f"m{i}") for i, ts in enumerate(timestamps, 1)
    )
    expected = [uuid for *_, uuid in sorted_by_time]

    assert rows(folders.folder_contents(mail_df)) == [("a", "big", 1000, expected)]
    pages = [uuids for *_, uuids in rows(folders.folder_pages(mail_df, 300))]
    assert pages == [expected[start : start + 300] for start in range(0, 1000, 300)]


def test_top_senders_break_ties_by_address(spark):
    mail_df = make_mail_df(
        spark, *({"sender": s} for s in ["b", "b", "c", "", None, None, None])
    )
    assert rows(senders.top_senders(mail_df, 2)) == [(1, "b", 2), (2, "", 1)]


def test_attachment_totals(spark):
    mail_df = make_mail_df(
        spark, *({"attachment_count": n} for n in [0, 3, 4, 1, 5, None])
    )
    totals = senders.attachment_totals(mail_df).first()
    assert (totals.records, totals.known, totals.total, totals.even_records) == (
        6,
        5,
        13,
        2,
    )


def test_first_and_last_monday_of_year_are_grouped_separately(spark):
    mail_df = make_mail_df(
        spark,
        make_dated_record(2018, 1, 1),
        *[make_dated_record(2018, 12, 31)] * 3,
        make_dated_record(2018, 1, 2),
        {},
    )
    assert rows(timeline.weekday_series(mail_df)) == [
        (date(2018, 1, 1), 2018, 1, 1, 33),
        (date(2018, 12, 31), 2019, 1, 3, 100),
    ]
    with pytest.raises(ValueError, match="Montag"):
        timeline.weekday_series(mail_df, "Montag")


def test_calendar_fields_use_given_time_zone(spark):
    mail_df = make_mail_df(spark, {"date_utc_epoch": -1})
    assert rows(timeline.calendar_fields(mail_df)) == [
        ("m1", date(1969, 12, 31), "Wednesday", 23, 1970, 1, 1969, 365)
    ]
    assert rows(timeline.calendar_fields(mail_df, "Asia/Kolkata")) == [
        ("m1", date(1970, 1, 1), "Thursday", 5, 1970, 1, 1970, 1)
    ]


def test_hourly_volume_handles_out_of_range_timestamps(spark):
    extremes = [2**63 - 1, -(2**63), 1_500_000_000 * 10**9]
    mail_df = make_mail_df(
        spark, *({"date_utc_epoch": epoch_ms} for epoch_ms in extremes)
    )
    day_names = [
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
        "Monday",
        "Tuesday",
        "Wednesday",
    ]
    expected = [
        (day_names[t // 86_400_000 % 7], t // 3_600_000 % 24, 1) for t in extremes
    ]
    assert rows(timeline.hourly_volume(mail_df)) == sorted(expected)
    assert rows(timeline.calendar_fields(mail_df).select("sent_on")) == [(None,)] * 3


def test_local_hours_follow_daylight_saving(spark):
    directory_df = make_df(
        spark, "user_name STRING, time_zone STRING", [("a", "America/Chicago")]
    )
    mail_df = make_mail_df(
        spark,
        make_folder_record("a", "x", **make_dated_record(2018, 3, 11, 7, 59)),
        make_folder_record("a", "x", **make_dated_record(2018, 3, 11, 8)),
        make_folder_record("unlisted", "x", **make_dated_record(2018, 3, 11, 8)),
    )
    enriched_df = owners.with_time_zone(mail_df, directory_df)
    assert rows(timeline.hourly_volume(enriched_df, col("time_zone"), "time_zone")) == [
        ("America/Chicago", "Sunday", 1, 1),
        ("America/Chicago", "Sunday", 3, 1),
        ("UTC", "Sunday", 8, 1),
    ]


def test_removes_custom_stop_words_by_whole_word_match(spark):
    mail_df = make_mail_df(spark, "Rain, or RAINBOW? rain_or", "Or", None)
    assert rows(words.remove_stop_words(mail_df, ["OR", "rain"])) == [
        ("m1", "rainbow rain_or", 2, 2),
        ("m2", "", 0, 1),
        ("m3", None, None, None),
    ]
    assert rows(words.remove_stop_words(mail_df, []))[1] == ("m2", "or", 1, 0)
