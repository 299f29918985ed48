"""Postings per task must not grow with archive size when building a search index."""

import re

import pyarrow.parquet as pq

from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import hybrid_broadcast_join
from tests.support import final_plan, rows


def test_rare_term_join_uses_message_partition_count(spark, as_on_a_cluster):
    weights_df = materialize(spark.range(1500).selectExpr("id AS term", "id AS df"))
    postings_df = (
        spark.range(3000)
        .selectExpr("id AS uuid", "id % 1500 AS term")
        .repartition(11, "uuid")
    )
    joined_df = hybrid_broadcast_join(
        postings_df, weights_df, ["term"], "df", partitioned_by=[11, "uuid"]
    )
    assert set(
        re.findall(r"hashpartitioning\(term#\w+, (\d+)\)", final_plan(joined_df))
    ) == {"11"}
    assert rows(joined_df) == sorted((n % 1500, n, n % 1500) for n in range(3000))
