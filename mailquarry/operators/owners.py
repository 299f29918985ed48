"""Join mail with the mailbox owner directory ``(user_name, address, signature, time_zone)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, split

from mailquarry.functions.fields import user_name
from mailquarry.operators.senders import sent_time_aggregates
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join


def with_owner(mail: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the ``user_name``, ``listed``, ``owner_address`` and ``own_mail`` columns.

    ``listed`` is true if the user is in ``owners``, and ``own_mail`` is true if the owner sent the
    message. Mail from unlisted mailboxes is kept.
    """
    directory = owners.select(
        "user_name", lit(True).alias("listed"), col("address").alias("owner_address")
    )
    return (
        lookup_join(mail.select("*", user_name()), directory, ["user_name"], "left")
        .withColumn("own_mail", col("sender") == col("owner_address"))
        .fillna(False, ["listed", "own_mail"])
    )


def count_sent_by_owner(owners: DataFrame, mail: DataFrame) -> DataFrame:
    """Return each owner's count of sent ``messages`` (possibly 0) and first and last sent times."""
    sender_stats = mail.groupBy(col("sender").alias("address")).agg(
        count("*").alias("messages"), *sent_time_aggregates()
    )
    return (
        lookup_join(
            owners.select("user_name", "address"),
            materialize(sender_stats),
            ["address"],
            "left",
        )
        .select("user_name", *sender_stats.columns)
        .fillna(0, ["messages"])
    )


def with_time_zone(
    mail: DataFrame, owners: DataFrame, default: str = "UTC"
) -> DataFrame:
    """Add the mailbox owner's ``time_zone``, or ``default`` if it is missing or invalid."""
    is_valid = col("time_zone").isin(_supported_time_zones(owners.sparkSession))
    owner_zones = owners.filter(is_valid).select("user_name", "time_zone")
    joined = lookup_join(
        mail.select("*", user_name()), owner_zones, ["user_name"], "left"
    )
    return joined.fillna(default, ["time_zone"])


def _supported_time_zones(spark: SparkSession) -> DataFrame:
    """Return the several hundred Area/Location time zone ids supported by Spark's JVM."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds())
    zones = spark.tvf.explode(split(lit(zone_ids), " ")).toDF("name")
    return zones.filter(col("name").contains("/") & ~col("name").startswith("SystemV/"))
