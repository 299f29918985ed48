"""Sample a training mix whose token counts follow target weights over a hierarchy of sources.

The token budget is allocated top-down through levels such as domain, language and source. Each leaf
then fills its budget from its documents, using a seeded shuffle for each epoch.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_element_at,
    xxhash64,
)

from mailquarry.llm.rows import pack_row, unpack_row
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.evaluation import with_computed_column
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.ordering import running_sum

_OUTPUT_COLUMNS = ("n_tokens", "epoch", "shuffle_key")


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a column and the weight of each value relative to its siblings.

    Null and unlisted values get the ``default`` weight. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, value: Column) -> Column:
        """Look up the weight for a value of this level's column."""
        entries = (
            lit(x)
            for name, weight in self.weights.items()
            for x in (name, float(weight))
        )
        weight_map = create_map(*entries).cast("MAP<STRING, DOUBLE>")
        return coalesce(try_element_at(weight_map, value), lit(float(self.default)))


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a mix of ``total_tokens`` tokens, or ``corpus_share`` of the corpus if None.

    No document is used more than ``max_epochs`` times.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def read_recipe(path: str) -> MixRecipe:
    """Read a ``MixRecipe`` from a JSON file, parsing each of its levels as a ``MixLevel``."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return MixRecipe([MixLevel(**level) for level in config.pop("levels")], **config)


def mix_sources(
    docs: DataFrame, recipe: MixRecipe, token_count: Column, *, key: str = "doc_id"
) -> DataFrame:
    """Return a row per sampled document and ``epoch`` (from 0), with ``n_tokens`` and ``shuffle_key``.

    Each leaf contributes the longest prefix that fits its budget, ordered by epoch and then by
    ``shuffle_key``. A leaf therefore falls short by less than one document, and increasing the
    budget only adds rows. Within a leaf, rows with the same key (including null) are kept or dropped
    together. Rows with a null or non-positive ``token_count`` are excluded. Empty input produces an
    empty mix.

    Only keys and token counts are sorted. Full documents are then filtered by their leaf's cutoff.
    """
    path = array(*(col(level.column).cast("string") for level in recipe.levels))
    packed_df = docs.select(
        pack_row(docs, _OUTPUT_COLUMNS),
        path.alias("path"),
        col(key).alias("id"),
        token_count.alias("n_tokens"),
    )
    packed_df = with_computed_column(
        packed_df, "n_tokens", col("n_tokens").cast("long")
    ).filter("n_tokens > 0")
    doc_sizes = materialize(packed_df.drop("row"))
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            count("*").alias("docs"), F.sum("n_tokens").alias("tokens")
        )
    )
    doc_counts = leaves.select("path", "docs")
    epoch_plans = materialize(
        compute_leaf_budgets(leaves, recipe).selectExpr(
            "path",
            "int(budget div tokens) AS last_epoch",
            "budget % tokens AS remainder",
        )
    )

    def build_shuffle_key(epoch_col: str) -> Column:
        return xxhash64(lit(recipe.seed), epoch_col, "id").alias("shuffle_key")

    last_epoch_df = lookup_join(doc_sizes, epoch_plans, ["path"], census=doc_counts)
    last_epoch_df = last_epoch_df.select("*", build_shuffle_key("last_epoch")).drop(
        "id"
    )
    cutoffs = materialize(
        running_sum(last_epoch_df, ["path"], ["shuffle_key"], col("n_tokens"), "so_far")
        .filter("so_far > remainder")
        .groupBy("path", "last_epoch")
        .agg(F.min("shuffle_key").alias("cut_off"))
    )
    sampled_df = (
        lookup_join(packed_df, cutoffs, ["path"], census=doc_counts)
        .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .select("*", build_shuffle_key("epoch"))
        .filter("epoch < last_epoch OR shuffle_key < cut_off")
    )
    return unpack_row(sampled_df, *_OUTPUT_COLUMNS)


def compute_leaf_budgets(leaves: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute the ``budget``, in whole tokens, of each leaf not excluded by a zero weight.

    ``leaves`` is a materialized ``(path, tokens)`` table. A node's budget is split among its
    children by weight, capped at the capacity of each child's subtree. A node's shortfall is
    redistributed to its siblings first, and only what they cannot cover goes to the parent's siblings.
    """
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = recipe.corpus_share * (
            leaves.agg(F.sum("tokens")).first()[0] or 0
        )
    weights = [
        level.weight_of(col("path")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    active_leaves = leaves.filter(array_min(array(*weights)) > 0)

    parents = None
    for depth, weight in enumerate(weights):
        nodes = (
            active_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("tokens").alias("tokens"))
            .select(
                "*", F.slice("path", 1, depth).alias("parent"), weight.alias("weight")
            )
        )
        if parents is None:
            nodes = nodes.withColumn("shared", lit(float(total_budget)))
        else:
            nodes = nodes.join(
                parents.selectExpr("path AS parent", "budget AS shared"), "parent"
            )
        parents = _allocate_sibling_budgets(nodes, col("tokens") * recipe.max_epochs)
    return parents.select("path", "tokens", floor(F.round("budget", 6)).alias("budget"))


def _allocate_sibling_budgets(nodes: DataFrame, capacity: Column) -> DataFrame:
    """Allocate ``min(capacity, weight * rate)`` to each node, with one rate per parent (water-filling).

    Siblings saturate in ascending order of capacity / weight. Each node yields a candidate rate by
    assuming that only the preceding siblings are saturated, and the true rate is the largest of these.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(capacity / col("weight"), "path")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = sibling_window.orderBy(
        (capacity / col("weight")).desc(), desc("path")
    )
    remaining_budget = col("shared") - coalesce(
        F.sum(capacity).over(preceding_window), lit(0)
    )
    return nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(desc_window)
    ).withColumn(
        "budget", least(capacity, F.max("rate").over(sibling_window) * col("weight"))
    )
