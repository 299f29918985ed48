"""Mail activity over time. Bad timestamps are used as is; volume counts exclude undated mail."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofyear, desc, rank, weekofyear, year

from mailquarry.functions.calendar import (
    millis_to_date,
    day_and_hour_columns,
    iso_year,
    weekday_number,
)
from mailquarry.functions.fields import sent_at, chronological_order
from mailquarry.plans.ordering import number_rows, top_rows


def number_chronologically(mail: DataFrame) -> DataFrame:
    """Add a ``pos`` row number: oldest first, undated last, with ties broken by id."""
    return number_rows(mail, chronological_order())


def get_earliest_messages(mail: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows of ``number_chronologically`` without a full sort."""
    return top_rows(mail, chronological_order(), n, "pos")


def calendar_fields(mail: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return each record's date, weekday, hour, ISO week, year and day of year in ``zone``."""
    date = millis_to_date(sent_at(), zone)
    return mail.select(
        "uuid",
        date.alias("sent_on"),
        *day_and_hour_columns(sent_at(), zone),
        iso_year(date).alias("iso_year"),
        weekofyear(date).alias("iso_week"),
        year(date).alias("calendar_year"),
        dayofyear(date).alias("day_of_year"),
    )


def hourly_volume(mail: DataFrame, zone: Column | str = "UTC", *keys: str) -> DataFrame:
    """Count ``messages`` by weekday, hour and any extra ``keys``. Empty hours are omitted."""
    dated = mail.filter(sent_at().isNotNull())
    return dated.groupBy(*keys, *day_and_hour_columns(sent_at(), zone)).agg(
        count("*").alias("messages")
    )


def busiest_hours(mail: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add a ``rank`` by descending count to ``hourly_volume`` (at most 168 rows). Ties share it."""
    rank_window = Window.orderBy(desc("messages"))
    return hourly_volume(mail, zone).withColumn("rank", rank().over(rank_window))


def filter_by_weekday(mail: DataFrame, weekday: str, zone: str = "UTC") -> DataFrame:
    """Keep mail sent on ``weekday``, given by its English name."""
    return mail.filter(
        F.weekday(millis_to_date(sent_at(), zone)) == weekday_number(weekday)
    )


def weekday_series(
    mail: DataFrame, weekday: str = "Monday", zone: str = "UTC"
) -> DataFrame:
    """Return the message count of each ``weekday`` date, and its integer percentage of the peak."""
    daily_counts = (
        filter_by_weekday(mail, weekday, zone)
        .groupBy(millis_to_date(sent_at(), zone).alias("sent_on"))
        .agg(count("*").alias("messages"))
    )
    peak = daily_counts.agg(F.max("messages")).scalar()
    return daily_counts.select(
        "sent_on",
        iso_year("sent_on").alias("iso_year"),
        weekofyear("sent_on").alias("iso_week"),
        "messages",
        (col("messages") / peak * 100).cast("int").alias("percent_of_peak"),
    )
