"""Folder statistics and listings. User and folder names are matched exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from mailquarry.functions.calendar import (
    DAY_NAMES,
    day_and_hour_columns,
    weekday_number,
)
from mailquarry.functions.fields import (
    folder_name,
    sent_at,
    chronological_order,
    user_name,
)
from mailquarry.functions.lists import collect_sorted_list
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.ordering import running_sum

FOLDER_KEYS = ["user_name", "folder_name"]


def select_mail_with_folder(mail: DataFrame, *columns: str) -> DataFrame:
    """Select ``user_name``, ``folder_name`` and the given columns where both names are non-null."""
    return mail.select(user_name(), folder_name(), *columns).dropna(subset=FOLDER_KEYS)


def user_folders(mail: DataFrame) -> DataFrame:
    """Return the distinct ``(user_name, folder_name)`` pairs."""
    return select_mail_with_folder(mail).distinct()


def count_folders_per_user(folders: DataFrame) -> DataFrame:
    """Compute each user's ``folder_count`` from the output of ``user_folders``."""
    return folders.groupBy("user_name").agg(count("*").alias("folder_count"))


def summarize_folder_counts(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_folders_per_user`` into one row with the min, max, totals and average."""
    return counts.agg(
        F.min("folder_count").alias("min_folders"),
        F.max("folder_count").alias("max_folders"),
        coalesce(F.sum("folder_count"), lit(0)).alias("total_folders"),
        count("*").alias("total_users"),
        avg("folder_count").alias("avg_folders"),
    )


def users_with_folder_count(
    counts: DataFrame, folder_count: int | None = None
) -> DataFrame:
    """Filter ``count_folders_per_user`` rows to the given count, which defaults to the maximum."""
    target_count = (
        counts.agg(F.max("folder_count")).scalar()
        if folder_count is None
        else folder_count
    )
    return counts.filter(col("folder_count") == target_count)


def list_folders(folders: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Number each user's ``user_folders`` rows in name order, optionally only for ``users``."""
    if users is not None:
        folders = lookup_join(folders, materialize(users), ["user_name"])
    return running_sum(folders, ["user_name"], ["folder_name"], lit(1), "pos")


def filter_mail_by_users(
    mail: DataFrame, user: str | None = None, folder_count: int | None = None
) -> DataFrame:
    """Return ``select_mail_with_folder`` rows with their date, which may be null.

    Optionally filter to one ``user``, or to users with exactly ``folder_count`` folders.
    """
    folder_mail = select_mail_with_folder(mail, "date_utc_epoch")
    if user is not None:
        folder_mail = folder_mail.filter(col("user_name") == user)
    if folder_count is None:
        return folder_mail
    user_stats = folder_mail.groupBy("user_name").agg(
        count_distinct("folder_name").alias("folder_count"),
        count("*").alias("messages"),
    )
    users = materialize(
        users_with_folder_count(user_stats, folder_count).drop("folder_count")
    )
    return lookup_join(folder_mail, users, ["user_name"], "semi", census=users)


def folder_profiles(folder_mail: DataFrame, weekday: str = "Monday") -> DataFrame:
    """Compute per-folder statistics from the output of ``filter_mail_by_users``.

    ``folder_count`` is the user's number of folders and ``messages`` is the folder's message count.
    ``by_weekday`` counts dated mail by UTC weekday, Monday first. ``peak_hour`` is the busiest hour
    on ``weekday``, with ties going to the earliest, or null if the folder has no mail on that day.
    """
    on_weekday = col("day_name") == DAY_NAMES[weekday_number(weekday)]
    weekday_counts = (
        F.sum(when(col("day_name") == day, col("count")).otherwise(0))
        for day in DAY_NAMES
    )
    peak = F.min(when(on_weekday, struct(-col("count"), "hour_of_day")))
    profiles = materialize(
        folder_mail.groupBy(*FOLDER_KEYS, *day_and_hour_columns(sent_at()))
        .count()
        .groupBy(*FOLDER_KEYS)
        .agg(
            F.sum("count").alias("messages"),
            array(*weekday_counts).alias("by_weekday"),
            peak["hour_of_day"].alias("peak_hour"),
        )
    )
    counts = materialize(count_folders_per_user(profiles))
    return lookup_join(profiles, counts, ["user_name"], census=counts).select(
        *FOLDER_KEYS, "folder_count", "messages", "by_weekday", "peak_hour"
    )


def folder_pages(mail: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate each folder's message ids chronologically, one ``uuids`` array per 1-based ``page``.

    No task or row holds a whole folder, so this scales to folders of any size.
    """
    folder_mail = select_mail_with_folder(mail, "uuid", "date_utc_epoch")
    numbered = running_sum(
        folder_mail, FOLDER_KEYS, chronological_order(), lit(1), "pos"
    )
    return numbered.groupBy(
        *FOLDER_KEYS, ceil(col("pos") / page_size).alias("page")
    ).agg(collect_sorted_list("uuid", "pos").alias("uuids"))


def folder_contents(mail: DataFrame) -> DataFrame:
    """Return one row per folder with its ``messages`` count and chronologically sorted ``uuids``.

    Range partitions are sorted and collected in parallel, so the last step only concatenates them.
    Each array must still fit in one row; ``folder_pages`` has no such limit.
    """
    chunks = (
        select_mail_with_folder(mail, "uuid", "date_utc_epoch")
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*FOLDER_KEYS, *chronological_order(), "origin")
        .withColumn("stretch", spark_partition_id())
        .groupBy(*FOLDER_KEYS, "stretch")
        .agg(collect_sorted_list("uuid", sent_at().isNull(), sent_at()).alias("uuids"))
    )
    merged = chunks.groupBy(*FOLDER_KEYS).agg(
        flatten(collect_sorted_list("uuids", "stretch")).alias("uuids")
    )
    return merged.select(
        *FOLDER_KEYS, array_size("uuids").cast("long").alias("messages"), "uuids"
    )


def compare_folders(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return each side's row count and sorted folder names for every ``uuid`` in either table.

    Duplicates are shuffled as one row with a count, and only expanded in the final arrays.
    """
    sides = {"stored": col("is_stored"), "arrived": ~col("is_stored")}
    counts = (
        stored.select("uuid", folder_name(), lit(True).alias("is_stored"))
        .union(arrived.select("uuid", folder_name(), lit(False)))
        .groupBy("uuid", "folder_name")
        .agg(*(count_if(condition).alias(side) for side, condition in sides.items()))
    )
    folder_entry = when(col("folder_name").isNotNull(), struct("folder_name", *sides))
    grouped = counts.groupBy("uuid").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in sides),
        sort_array(collect_list(folder_entry)).alias("named"),
    )

    def expand_folders(side: str) -> Column:
        runs = transform(
            "named", lambda x: array_repeat(x["folder_name"], x[side].cast("int"))
        )
        return flatten(runs)

    return grouped.withColumns(
        {f"{side}_folders": expand_folders(side) for side in sides}
    ).drop("named")
