"""Deduplication by row position is exact and does not shuffle the data rows."""

import random
from collections import Counter

from pyspark.sql.functions import explode, lit, rand, upper

from mailquarry.plans import positions
from mailquarry.plans.checkpoints import union_sequentially
from tests.support import (
    make_df,
    only_readable,
    rows,
    settings,
    shuffled_columns,
    write_parquet,
)

SCHEMA = "key STRING, body STRING"


def test_deduplicate_by_position_returns_unique_keys_in_whole_file_batches(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    rng = random.Random(2)
    keys_per_file = [
        [
            f"only {part}",
            *(rng.choice(["hot", str(rng.randrange(40_000))]) for _ in range(n)),
        ]
        for part, n in enumerate([9000, 5000, 0, 300])
    ]
    for file_index, keys in enumerate(keys_per_file):
        write_parquet(
            tmp_path / f"{file_index}.parquet",
            SCHEMA,
            [(key, key.upper()) for key in keys],
        )
    monkeypatch.setattr(positions, "PORTION_BYTES", 1000)

    batches = positions.deduplicate_by_position(
        spark.read.parquet(str(tmp_path)), "key"
    )
    assert len(batches) == 3 and not shuffled_columns(batches[0])
    key_counts = Counter(key for keys in keys_per_file for key in keys)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert rows(union_sequentially(batches)) == sorted(
            (key, key.upper(), n) for key, n in key_counts.items()
        )

    batch_keys = {row.key for row in batches[1].filter("key LIKE 'only%'").collect()}
    with only_readable(str(tmp_path), "key", batch_keys.__contains__) as readable_share:
        assert readable_share <= 0.5 and batches[1].count() > 0


def test_only_plain_parquet_scans_have_row_positions(spark, tmp_path):
    df = spark.read.parquet(write_parquet(tmp_path / "table", SCHEMA, [("a", "b")]))
    (tmp_path / "lines").write_text("a")
    assert positions.has_positions(df.filter("key > ''").select(upper("key")))
    unsupported_dfs = (
        df.union(df),
        df.withColumn("copy", explode(lit([1, 2]))),
        df.filter(rand() < 0.5),
        spark.read.text(str(tmp_path / "lines")),
        make_df(spark, SCHEMA, []),
    )
    assert not any(map(positions.has_positions, unsupported_dfs))
