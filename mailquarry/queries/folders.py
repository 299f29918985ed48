"""Queries on mail folder usage."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.jobs import archive
from mailquarry.operators import folders, statistics
from mailquarry.plans.checkpoints import materialize, new_temp_location
from mailquarry.queries.sql_fragments import FOLDER_NAME, USER_NAME
from mailquarry.sources.tables import read_table, table_location

_FOLDERS = f"""
WITH filed AS (
    SELECT {USER_NAME} AS user_name, {FOLDER_NAME} AS folder_name, uuid, date_utc_epoch
    FROM mail_records WHERE user_name IS NOT NULL AND folder_name IS NOT NULL),
counts AS (SELECT user_name, count(DISTINCT folder_name) AS folder_count FROM filed GROUP BY 1),
flagged AS (
    SELECT *, folder_count >= avg(folder_count) OVER () + 2 * stddev_pop(folder_count) OVER ()
              AS outlier
    FROM counts),
listed AS (
    SELECT user_name, folder_name,
           row_number() OVER (PARTITION BY user_name ORDER BY folder_name) AS pos, folder_count
    FROM (SELECT DISTINCT user_name, folder_name FROM filed) JOIN counts USING (user_name))
"""


def folders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct folders per user, flagging counts at or above mean + 2 standard deviations."""
    return statistics.flag_outliers(_folder_counts(spark, data_dir), "folder_count")


FOLDERS_PER_USER_SQL = f"{_FOLDERS} SELECT * FROM flagged"


def folder_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for folders per user, with and without high outliers."""
    stats = statistics.summarize_trimmed(
        _folder_counts(spark, data_dir), "folder_count"
    )
    return stats.toDF("scope", "users", "mean", "stdev", "min_folders", "max_folders")


FOLDER_COUNT_STATS_SQL = f"""{_FOLDERS}
SELECT scope, count(folder_count) AS users, avg(folder_count) AS mean,
       stddev_pop(folder_count) AS stdev, min(folder_count) AS min_folders,
       max(folder_count) AS max_folders
FROM (VALUES ('all'), ('trimmed')) scopes(scope) LEFT JOIN flagged ON scope = 'all' OR NOT outlier
GROUP BY scope
"""


def folder_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of folders per user with 100 equal-width buckets."""
    buckets = statistics.histogram(_folder_counts(spark, data_dir), "folder_count")
    return buckets.withColumnRenamed("n", "users")


FOLDER_COUNT_HISTOGRAM_SQL = f"""{_FOLDERS},
buckets AS (
    SELECT unnest(range(if(span = 0, 1, 100))) AS bucket, least, span
    FROM (SELECT min(folder_count) AS least, max(folder_count) - least AS span FROM counts)
    WHERE least IS NOT NULL)
SELECT bucket::INT AS bucket, least + bucket * span / 100 AS low,
       least + (bucket + 1) * span / 100 AS high, count(user_name) AS users
FROM buckets LEFT JOIN counts
  ON bucket = least(99, 100 * (folder_count - least) // greatest(span, 1))
GROUP BY ALL
"""


def top_filer_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders of the users with the highest folder count, numbered in name order."""
    user_folders = materialize(_user_folders(spark, data_dir))
    top_users = folders.users_with_folder_count(
        folders.count_folders_per_user(user_folders)
    )
    top_user_folders = folders.list_folders(user_folders, top_users)
    return top_user_folders.select("user_name", "folder_name", "pos", "folder_count")


TOP_FILER_FOLDERS_SQL = f"""{_FOLDERS}
SELECT * FROM listed WHERE folder_count = (SELECT max(folder_count) FROM counts)
"""


def user_folder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's distinct folders, numbered in name order."""
    return folders.list_folders(_user_folders(spark, data_dir))


USER_FOLDER_LIST_SQL = f"{_FOLDERS} SELECT user_name, folder_name, pos FROM listed"


def folder_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the min, max, total and average folder counts, and read it back."""
    report_path = new_temp_location(spark)
    archive.report_folder_totals(
        spark, table_location(data_dir, "mail_records"), report_path
    )
    return archive.read_folder_totals(spark, report_path)


FOLDER_TOTALS_REPORT_SQL = f"""{_FOLDERS}
SELECT min(folder_count) AS min_folders, max(folder_count) AS max_folders,
       coalesce(sum(folder_count), 0)::BIGINT AS total_folders, count(*) AS total_users,
       avg(folder_count) AS avg_folders
FROM counts
"""


def folder_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect message IDs into one chronologically sorted array per user and folder."""
    return folders.folder_contents(read_table(spark, data_dir, "mail_records"))


FOLDER_CONTENTS_SQL = f"""{_FOLDERS}
SELECT user_name, folder_name, count(*) AS messages,
       list(uuid ORDER BY date_utc_epoch NULLS LAST, uuid) AS uuids
FROM filed GROUP BY ALL
"""


def folder_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate message IDs per user and folder in chronological order, 50 per page."""
    return folders.folder_pages(
        read_table(spark, data_dir, "mail_records"), page_size=50
    )


FOLDER_PAGES_SQL = f"""{_FOLDERS}
SELECT user_name, folder_name, (pos + 49) // 50 AS page, list(uuid ORDER BY pos) AS uuids
FROM (SELECT *, row_number() OVER (PARTITION BY user_name, folder_name
                                   ORDER BY date_utc_epoch NULLS LAST, uuid) AS pos FROM filed)
GROUP BY ALL
"""


def message_folder_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the archive and new arrivals by message ID, listing the folders on each side."""
    return folders.compare_folders(
        read_table(spark, data_dir, "mail_records"),
        read_table(spark, data_dir, "mail_arrivals"),
    )


MESSAGE_FOLDER_COGROUP_SQL = f"""
SELECT uuid, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS arrived_rows,
       coalesce(list(name ORDER BY name) FILTER (is_stored AND name IS NOT NULL), [])
           AS stored_folders,
       coalesce(list(name ORDER BY name) FILTER (NOT is_stored AND name IS NOT NULL), [])
           AS arrived_folders
FROM (SELECT uuid, {FOLDER_NAME} AS name, true AS is_stored FROM mail_records
      UNION ALL SELECT uuid, {FOLDER_NAME}, false FROM mail_arrivals)
GROUP BY uuid
"""


def _user_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return folders.user_folders(read_table(spark, data_dir, "mail_records"))


def _folder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return folders.count_folders_per_user(_user_folders(spark, data_dir))
