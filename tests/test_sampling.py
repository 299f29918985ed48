import functools
import itertools
import math
import random

from pyspark.sql import DataFrame

from mailquarry.operators import sampling
from mailquarry.queries import prose
from mailquarry.queries.sampling import take_sample
from mailquarry.sources.tables import SCHEMAS
from tests.support import make_df, rows


def test_sample_has_exactly_ten_messages_with_high_letter_ratio(spark, small_archive):
    population = rows(
        prose.sql_letter_ratio(spark, small_archive).select("line_id", "payload")
    )
    sample = rows(take_sample(spark, small_archive))
    assert len(set(sample)) == len(sample) == 10
    assert set(sample) <= set(population)


def test_sample_depends_only_on_seed(spark):
    df = spark.range(50)
    sample = rows(sampling.take_sample(df, "id", 5, seed=1))
    assert rows(sampling.take_sample(df.repartition(7), "id", 5, seed=1)) == sample
    assert rows(sampling.take_sample(df, "id", 5, seed=2)) != sample
    assert rows(sampling.take_sample(df, "id", 99, seed=1)) == rows(df)


def test_sampling_is_uniform(spark):
    df = spark.range(6, numPartitions=1)
    samples = [sampling.take_sample(df, "id", 2, seed) for seed in range(120)]
    draw_counts = rows(functools.reduce(DataFrame.union, samples).groupBy("id").count())
    assert len(draw_counts) == 6
    assert all(abs(count - 40) <= 3 * math.sqrt(40) for _, count in draw_counts)


def test_weighted_draws_match_linear_scan(spark, as_on_a_cluster):
    rng = random.Random(11)
    weights = [None, -1, 0, 1, 1, 2, 9, 500, 2**40]
    items = [
        (i, rng.choice([0, rng.randrange(60)]), f"item {i % 7}", rng.choice(weights))
        for i in range(1500)
    ]
    requests = [
        (i, rng.choice([0, rng.randrange(70)]), rng.choice([0.0, 0.5, rng.random()]))
        for i in range(1500)
    ]

    def select_by_linear_scan(list_id, draw):
        entries = [item for item in items if item[1] == list_id and (item[3] or 0) > 0]
        cumulative_weights = list(itertools.accumulate(entry[3] for entry in entries))
        for (item_id, _, item, _), cumulative_weight in zip(
            entries, cumulative_weights
        ):
            if cumulative_weight >= draw * cumulative_weights[-1]:
                return item_id, item
        return None, None

    draws_df = sampling.weighted_draws(
        make_df(spark, SCHEMAS["draw_requests"], requests),
        make_df(spark, SCHEMAS["weighted_items"], items),
    )
    assert rows(draws_df) == [
        (draw_id, *select_by_linear_scan(*request)) for draw_id, *request in requests
    ]
