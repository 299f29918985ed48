"""Random sampling and weighted draws that are reproducible across runs and clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    col,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.ordering import running_max, running_sum


def take_sample(df: DataFrame, id_column: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows without replacement, or all rows if there are fewer. Ids must be unique."""
    return df.orderBy(xxhash64(lit(seed), id_column), id_column).limit(n)


def weighted_draws(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Select an ``item_id`` and ``item`` for each request ``(draw_id, list_id, draw)``.

    ``items`` holds the lists as ``(item_id, list_id, item, weight)``. The result is the first entry
    whose cumulative weight reaches ``draw`` times the list's total. It is null if ``draw`` is
    outside [0, 1) or the list has no positive weight.

    Requests are unioned with the entries, sorted and matched as in an as-of join, so the cost is a
    sort of both tables regardless of a list's size or how many requests reference it.
    """
    weight = col("weight").cast("decimal(19, 0)")
    entries = items.filter(col("weight") > 0)
    totals = materialize(entries.groupBy("list_id").agg(F.sum(weight).alias("total")))
    cumulative_weights = running_sum(
        entries, ["list_id"], ["item_id"], weight, "reach"
    ).select(
        "list_id",
        col("reach").cast("double").alias("place"),
        struct(bitwise_not("item_id").alias("earliness"), "item_id", "item").alias(
            "entry"
        ),
    )

    draw = when((col("draw") >= 0) & (col("draw") < 1), col("draw"))
    targets = lookup_join(
        requests, totals, ["list_id"], "left", row_id="draw_id"
    ).select("list_id", (draw * col("total").cast("double")).alias("place"), "draw_id")
    is_valid = col("place").isNotNull()
    combined = cumulative_weights.unionByName(
        targets.filter(is_valid), allowMissingColumns=True
    )
    descending_order = [desc("place"), asc_nulls_first("draw_id")]
    matches = running_max(combined, ["list_id"], descending_order, col("entry"), "pick")
    return (
        matches.filter(col("draw_id").isNotNull())
        .select("draw_id", "pick.item_id", "pick.item")
        .unionByName(
            targets.filter(~is_valid).select("draw_id"), allowMissingColumns=True
        )
    )
