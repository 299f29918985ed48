"""Calendar and time series queries on sent timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailquarry.operators import owners, timeline
from mailquarry.queries.sql_fragments import SENT_AT, USER_NAME
from mailquarry.sources.tables import read_table


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's UTC date, weekday, hour, ISO week and year."""
    return timeline.calendar_fields(read_table(spark, data_dir, "mail_records"))


CALENDAR_FIELDS_SQL = f"""
SELECT uuid, t::DATE AS sent_on, dayname(t) AS day_name, hour(t)::INT AS hour_of_day,
       isoyear(t)::INT AS iso_year, week(t)::INT AS iso_week, year(t)::INT AS calendar_year,
       dayofyear(t)::INT AS day_of_year
FROM (SELECT uuid, {SENT_AT} AS t FROM mail_records)
"""


def mail_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the UTC hours of the week by message count."""
    return timeline.busiest_hours(read_table(spark, data_dir, "mail_records"))


MAIL_BY_HOUR_OF_WEEK_SQL = f"""
SELECT dayname({SENT_AT}) AS day_name, hour({SENT_AT})::INT AS hour_of_day, count(*) AS messages,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS rank
FROM mail_records WHERE date_utc_epoch IS NOT NULL GROUP BY 1, 2
"""


def local_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by hour of the week in each mailbox owner's time zone."""
    mail_with_tz_df = owners.with_time_zone(
        read_table(spark, data_dir, "mail_records"),
        read_table(spark, data_dir, "mailbox_owners"),
    )
    return timeline.hourly_volume(mail_with_tz_df, col("time_zone"), "time_zone")


LOCAL_HOUR_OF_WEEK_SQL = f"""
WITH zoned AS MATERIALIZED (
    SELECT coalesce(time_zone, 'UTC') AS time_zone, timezone('UTC', {SENT_AT}) AS instant
    FROM mail_records LEFT JOIN (
        SELECT * FROM mailbox_owners
        WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%')
    ) ON user_name = {USER_NAME}
    WHERE date_utc_epoch IS NOT NULL)
SELECT time_zone, dayname(timezone(time_zone, instant)) AS day_name,
       hour(timezone(time_zone, instant))::INT AS hour_of_day, count(*) AS messages
FROM zoned GROUP BY ALL
"""


def monday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Monday's message count and its percentage of the peak Monday count."""
    return timeline.weekday_series(
        read_table(spark, data_dir, "mail_records"), "Monday"
    )


MONDAY_SERIES_SQL = f"""
SELECT sent_on, isoyear(sent_on)::INT AS iso_year, week(sent_on)::INT AS iso_week,
       count(*) AS messages, trunc(count(*) / max(count(*)) OVER () * 100)::INT AS percent_of_peak
FROM (SELECT {SENT_AT}::DATE AS sent_on FROM mail_records)
WHERE isodow(sent_on) = 1 GROUP BY sent_on
"""


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a global row number in chronological order."""
    mail_df = read_table(spark, data_dir, "mail_records")
    return timeline.number_chronologically(mail_df.select("uuid", "date_utc_epoch"))


SORT_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY date_utc_epoch NULLS LAST, uuid) AS pos, uuid, date_utc_epoch
FROM mail_records
"""


def earliest_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest messages in the archive, including their bodies."""
    mail_df = read_table(spark, data_dir, "mail_records")
    return timeline.get_earliest_messages(
        mail_df.select("uuid", "sender", "date_utc_epoch", "body")
    )


EARLIEST_MAIL_SQL = """
SELECT (row_number() OVER (ORDER BY date_utc_epoch NULLS LAST, uuid))::INT AS pos,
       uuid, sender, date_utc_epoch, body
FROM mail_records QUALIFY pos <= 10
"""
