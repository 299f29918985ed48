"""Holdout scores must match whether a key is scored in a single task or via a join to its model."""

import math

from mailquarry.operators import holdout
from mailquarry.plans import joins
from mailquarry.plans.checkpoints import materialize
from tests.support import assert_same_rows, make_df, rows

# Synthetic skewed data: one writer accounts for more than half of the texts.
TEXTS = [("busy", "We like gas."), ("busy", "We like oil.")] * 3 + [
    ("rare", "We like gas. No."),
    ("rare", "We like gas."),
    ("once", "We like gas."),
]


def test_only_hot_key_models_are_shuffled_and_materialized(
    spark, as_on_a_cluster, monkeypatch
):
    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    monkeypatch.setattr(holdout, "materialize", materialize_spy)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    scores_df = holdout.leave_one_out(
        make_df(spark, "writer STRING, text STRING", TEXTS), ["writer"]
    )
    assert_same_rows(
        rows(scores_df),
        [
            ("busy", 6, 6, 30, 0, 6, math.exp(-math.log(2 / 5) / 5)),
            ("once", 1, 1, 5, 5, 0, None),
            ("rare", 2, 3, 13, 3, 2, math.exp(-math.log(1 / 2) / 10)),
        ],
    )
    model_dfs = [df for df in materialized_dfs if "w1" in df.columns]
    assert {row.writer for df in model_dfs for row in df.collect()} == {"busy"}
