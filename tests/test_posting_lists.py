"""An index stores each id once, and scoring minimizes shuffled postings within the broadcast limit."""

import pyarrow.parquet as pq

from mailquarry.jobs import index
from mailquarry.plans import joins
from tests.support import rows


def test_most_frequent_keys_are_selected_up_to_broadcast_limit(spark, as_on_a_cluster):
    lookup = spark.range(3000).selectExpr(
        "id AS key", "if(id = 0, 99999999, id) AS n", "1 AS one"
    )
    frequent_keys = joins.select_frequent_keys(lookup, ["key"], "n")
    assert rows(frequent_keys.select("key")) == [
        (key,) for key in [0, *range(2001, 3000)]
    ]
    assert joins.select_frequent_keys(lookup, ["key"], "one").isEmpty()
