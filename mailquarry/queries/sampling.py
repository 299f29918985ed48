"""Random and weighted sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.jobs import authors
from mailquarry.operators import prose, sampling
from mailquarry.queries.parameters import AUTHOR_PREFIX, SEED
from mailquarry.sources.tables import read_table, table_location


def take_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly ten of the author's high-letter-ratio messages for manual review."""
    author_df = authors.read_author_json(
        spark, table_location(data_dir, "mail_json"), AUTHOR_PREFIX
    )
    sample_df = sampling.take_sample(
        prose.filter_by_letter_ratio(author_df), "line_id", 10, SEED
    )
    return sample_df.withColumnRenamed("body", "payload")


def weighted_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one item from each request's list, with probability proportional to its weight."""
    return sampling.weighted_draws(
        read_table(spark, data_dir, "draw_requests"),
        read_table(spark, data_dir, "weighted_items"),
    )


WEIGHTED_DRAWS_SQL = """
WITH entries AS (
    SELECT *, (sum(weight) OVER (PARTITION BY list_id ORDER BY item_id))::DOUBLE AS reach,
           (sum(weight) OVER (PARTITION BY list_id))::DOUBLE AS total
    FROM weighted_items WHERE weight > 0),
picks AS (
    SELECT draw_id, min(item_id) AS item_id FROM draw_requests JOIN entries USING (list_id)
    WHERE draw >= 0 AND draw < 1 AND reach >= draw * total GROUP BY draw_id)
SELECT draw_id, item_id, item
FROM draw_requests LEFT JOIN picks USING (draw_id) LEFT JOIN weighted_items USING (item_id)
"""
