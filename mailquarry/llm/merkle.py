"""Merkle manifest of a dataset: a root hash over all rows, and an inclusion proof for each row.

Each group of rows has its own tree, and the group roots (*subroots*) are the leaves of a top tree.
Nodes store the interval of leaf ranks they cover instead of pointers. A leaf's ancestors are the
nodes whose interval contains its rank. Its siblings under an ancestor are the children whose
intervals lie entirely before or after that rank.

Levels are processed a few at a time, in *bands*. Within a band, the nodes under one top node form a
*bucket* of bounded size, which is the key of every shuffle. This spreads large groups across tasks,
and the upper part of a proof is computed once for all the leaves below it.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mailquarry.plans.checkpoints import (
    materialize,
    materialize_with_cleanup,
    release_checkpoints,
)
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.ordering import number_rows, running_sum
from mailquarry.sources import files, store

# Group trees are numbered from 0 in group order, so the top tree uses a negative ID.
TOP_TREE_ID = -1

_MAX_BUCKET_CHILDREN = 64
_BUCKET_KEYS = ["tree", "bucket"]


@dataclass(frozen=True)
class MerkleLayout:
    """Configuration of the ``fields`` hashed into each leaf and the shape of the trees.

    Rows form one tree per ``group``, ordered by ``key``. A node is the hash of up to ``fan_out``
    consecutive children; a single leftover child is hashed too. Hashes are the lowercase hex
    SHA-256 of the concatenated inputs.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fan_out: int = 2

    def __post_init__(self) -> None:
        if not 2 <= self.fan_out <= _MAX_BUCKET_CHILDREN:
            raise ValueError(
                f"The fan-out must lie between 2 and {_MAX_BUCKET_CHILDREN}"
            )

    def leaf(self) -> Column:
        """Return the row hash, encoding each field as "<byte length>:<text>", or "-" if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value), lit(":"), value) for value in values
        )
        return _sha256_concat(*(coalesce(field, lit("-")) for field in length_prefixed))

    @property
    def band_levels(self) -> int:
        """Number of tree levels per band."""
        return max(
            n
            for n in range(1, _MAX_BUCKET_CHILDREN)
            if self.fan_out**n <= _MAX_BUCKET_CHILDREN
        )

    def bucket_leaves(self, band: int) -> int:
        """Return the number of leaves under a full bucket in the given band."""
        return self.fan_out ** (self.band_levels * (band + 1))

    def bands(self, num_leaves: int) -> range:
        """Return the bands spanned by a tree of ``num_leaves`` leaves, always including band 0."""
        return range(
            1 + sum(self.bucket_leaves(band) < num_leaves for band in range(64))
        )


class Manifest(NamedTuple):
    """A dataset's trees as three materialized tables, plus the ``root`` hash (None if empty).

    ``leaves`` is ``(id, tree, rank, digest)`` and ``groups`` is ``(group, tree, size, subroot)``.
    ``nodes`` is ``(tree, level, low, high, digest, children)`` for all internal nodes, each of
    which covers the rank interval ``[low, high)``.
    """

    layout: MerkleLayout
    root: str | None
    leaves: DataFrame
    groups: DataFrame
    nodes: DataFrame


def build_manifest(df: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
    """Hash each row before any shuffle, then build the Merkle trees from the hashes.

    Groups are sorted ascending, with strings in byte order. Null groups and keys sort first. Every
    row becomes a leaf, including duplicates, and ties on the key are broken by hash. The subroot of
    a single-row group is its leaf, and if there is only one group, its subroot is the root.
    """
    hashed_df = materialize(
        df.select(
            _null_safe_key(layout.group).alias("group"),
            col(layout.key).alias("id"),
            layout.leaf().alias("digest"),
        )
    )
    trees = materialize_with_cleanup(lambda: _assign_tree_ids(hashed_df))
    leaves = materialize_with_cleanup(lambda: _rank_leaves(hashed_df, trees))
    num_groups, max_group_size = _get_group_stats(trees)

    nodes = _build_internal_nodes(leaves, max_group_size, layout)
    groups = materialize(
        trees.join(_get_tree_roots(leaves, nodes), "tree").selectExpr(
            "group.value AS group", "tree", "size", "digest AS subroot"
        )
    )
    release_checkpoints(hashed_df, trees)
    subroots = _to_top_tree_leaves(groups).withColumnRenamed("subroot", "digest")
    top_nodes = _build_internal_nodes(subroots, num_groups, layout)
    root = _get_tree_roots(subroots, top_nodes).agg(F.max("digest")).first()[0]
    return Manifest(layout, root, leaves, groups, nodes.union(top_nodes))


def build_inclusion_proofs(
    manifest: Manifest, leaves: DataFrame | None = None
) -> DataFrame:
    """Return ``(key, leaf, subroot, root, proof)`` for the given leaves, or for all by default.

    A proof has one step per ancestor, from the leaf up to the root. Each step holds the digests of
    the ``left`` and ``right`` siblings, concatenated into one possibly empty string per side.
    """
    proofs_df = _with_proofs(manifest.leaves if leaves is None else leaves, manifest)
    return proofs_df.select(
        col("id").alias(manifest.layout.key),
        col("digest").alias("leaf"),
        "subroot",
        _root_literal(manifest),
        "proof",
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its proof, without needing the manifest."""
    return aggregate(
        proof, leaf, lambda acc, step: _sha256_concat(step["left"], acc, step["right"])
    )


def audit_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a copy of the dataset against the manifest, with one result per distinct row in either.

    The output has the columns of ``build_inclusion_proofs``, plus the root recomputed from the
    row's own hash (``folded_root``), whether it matches the root (``verified``), the row's count in
    the dataset (``copies``) and in the manifest (``listed``), and a ``status``:

    * "intact": the row is in the manifest. Duplicates share the proof of the first occurrence.
    * "changed": the only new row for a key that lost exactly one row. It gets that row's proof.
    * "added": any other new row. It has no leaf or proof.
    * "missing": a manifest row that is neither present nor changed. Its ``folded_root`` is null.

    Null keys match each other. Columns not named in the layout are ignored.
    """
    joined_df = materialize_with_cleanup(lambda: _join_with_leaves(df, manifest))
    proofs_df = _with_proofs(joined_df.filter("leaf IS NOT NULL"), manifest)
    audit_df = proofs_df.unionByName(
        joined_df.filter("leaf IS NULL"), allowMissingColumns=True
    ).select(
        "*",
        _root_literal(manifest),
        compute_root_from_proof(col("found"), col("proof")).alias("folded_root"),
    )
    status = (
        when(isnull("leaf"), "added")
        .when(isnull("found"), "missing")
        .when(col("found") == col("leaf"), "intact")
        .otherwise("changed")
    )
    return audit_df.select(
        col("id.value").alias(manifest.layout.key),
        *("leaf", "subroot", "root", "proof", "folded_root"),
        expr("coalesce(folded_root = root, false) AS verified"),
        *("copies", "listed", status.alias("status")),
    )


def store_manifest(manifest: Manifest, location: str) -> str:
    """Replace the manifest at ``location`` and return the directory of the new version."""
    layout_cols = (
        lit(value).alias(name)
        for name, value in _layout_to_dict(manifest.layout).items()
    )
    metadata_df = manifest.groups.sparkSession.range(1, numPartitions=1).select(
        _root_literal(manifest), *layout_cols
    )
    tables = {name: getattr(manifest, name) for name in Manifest._fields[2:]}
    return store.publish_tables({"about": metadata_df, **tables}, location)


def load_manifest(spark: SparkSession, location: str) -> Manifest:
    """Load a manifest written by ``store_manifest``."""
    version_dir = store.resolve(spark, location)
    metadata_df, *tables = (
        spark.read.parquet(files.child(version_dir, name))
        for name in ("about", *Manifest._fields[2:])
    )
    root, fields, *layout_args = metadata_df.first()
    return Manifest(MerkleLayout(tuple(fields), *layout_args), root, *tables)


def _assign_tree_ids(hashed_df: DataFrame) -> DataFrame:
    group_sizes = materialize(hashed_df.groupBy("group").agg(count("*").alias("size")))
    return number_rows(group_sizes, ["group"]).selectExpr(
        "group", "pos - 1 AS tree", "size"
    )


def _rank_leaves(hashed_df: DataFrame, trees: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        hashed_df, trees, ["group"], census=trees.drop("tree")
    ).drop("group", "size")
    ranked_df = running_sum(joined_df, ["tree"], ["id", "digest"], lit(1), "so_far")
    return ranked_df.selectExpr("id", "tree", "so_far - 1 AS rank", "digest")


def _build_internal_nodes(
    leaves: DataFrame, max_leaves: int, layout: MerkleLayout
) -> DataFrame:
    """Build the internal nodes over leaves ``(tree, rank, digest)``, with one shuffle per band."""
    child_nodes = leaves.selectExpr("tree", "rank AS low", "rank + 1 AS high", "digest")
    band_dfs = []
    for band in layout.bands(max_leaves):
        levels = range(
            band * layout.band_levels + 1, (band + 1) * layout.band_levels + 1
        )
        sorted_children = sort_array(collect_list(struct("low", "high", "digest")))
        buckets = child_nodes.groupBy(
            "tree", _bucket_for_rank("low", band, layout)
        ).agg(sorted_children.alias(f"level_{levels[0] - 1}"))
        for level in levels:
            parents = _compute_parent_nodes(
                col(f"level_{level - 1}"), level, layout.fan_out
            )
            buckets = buckets.withColumn(f"level_{level}", parents)
        nodes = inline(concat(*(f"level_{level}" for level in levels)))
        band_dfs.append(materialize(buckets.select("tree", nodes)))
        child_nodes = band_dfs[-1].filter(col("level") == levels[-1])
    return reduce(DataFrame.union, band_dfs)


def _compute_parent_nodes(nodes: Column, level: int, fan_out: int) -> Column:
    """Compute the parents of a bucket's nodes. A lone node at rank 0 is the root and has none."""

    def get_child(index: Column) -> Column:
        return struct(
            *(nodes[index][name].alias(name) for name in ("low", "high", "digest"))
        )

    def slice_children(start: Column) -> Column:
        return transform(
            sequence(start, least(start + fan_out, size(nodes)) - 1), get_child
        )

    def build_parent(children: Column) -> Column:
        return struct(
            lit(level).alias("level"),
            array_min(children["low"]).alias("low"),
            array_max(children["high"]).alias("high"),
            _sha256_concat(array_join(children["digest"], "")).alias("digest"),
            children.alias("children"),
        )

    has_parents = (size(nodes) > 1) | (get(nodes, 0)["low"] > 0)
    starts = when(has_parents, sequence(lit(0), size(nodes) - 1, lit(fan_out)))
    return transform(transform(starts.otherwise(array()), slice_children), build_parent)


def _get_tree_roots(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the root ``digest`` of each tree."""
    first_leaves = leaves.filter("rank = 0").selectExpr("tree", "0 AS level", "digest")
    leftmost_nodes = first_leaves.union(
        nodes.filter("low = 0").select("tree", "level", "digest")
    )
    return leftmost_nodes.groupBy("tree").agg(max_by("digest", "level").alias("digest"))


def _with_proofs(entries: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot`` and ``proof`` to materialized, distinct rows with ``tree`` and ``rank``."""
    num_groups, max_group_size = _get_group_stats(manifest.groups)
    top_proofs = _build_proof_paths(
        _to_top_tree_leaves(manifest.groups),
        manifest,
        manifest.layout.bands(num_groups),
    )
    suffixes = top_proofs.selectExpr(
        "rank AS tree", "0L AS bucket", "subroot", "proof AS rest"
    )
    return _build_proof_paths(
        entries, manifest, manifest.layout.bands(max_group_size), suffixes
    )


def _build_proof_paths(
    entries: DataFrame,
    manifest: Manifest,
    bands: range,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add each entry's ``proof`` across ``bands``, then append ``rest`` from ``suffixes`` if given.

    Entries in a bucket share the path above it, so the recursion uses only one rank per bucket.
    """
    band, layout = bands[0], manifest.layout
    bucketed_df = entries.select("*", _bucket_for_rank("rank", band, layout))
    if len(bands) > 1:
        first_rank = col("bucket") * layout.bucket_leaves(band)
        bucket_starts = bucketed_df.select("tree", first_rank.alias("rank")).distinct()
        upper_proofs = _build_proof_paths(
            bucket_starts, manifest, bands[1:], suffixes
        ).withColumnRenamed("proof", "rest")
        suffixes = upper_proofs.select(
            "*", _bucket_for_rank("rank", band, layout)
        ).drop("rank")
    proofs_df = _with_proof_steps(bucketed_df, manifest, band)
    if suffixes is not None:
        proofs_df = proofs_df.join(suffixes.hint("merge"), _BUCKET_KEYS)
        proofs_df = proofs_df.withColumn("proof", concat("proof", "rest"))
    return proofs_df.drop("bucket", "rest")


def _with_proof_steps(entries: DataFrame, manifest: Manifest, band: int) -> DataFrame:
    """Range-join each entry to its ancestors in one band and add their ``proof`` steps."""
    in_band = expr(f"(level - 1) div {manifest.layout.band_levels}") == band
    ancestors = manifest.nodes.filter(in_band).select(
        col("tree").alias("node_tree"),
        _bucket_for_rank("low", band, manifest.layout).alias("node_bucket"),
        *("level", "low", "high", "children"),
    )
    join_condition = expr(
        "tree = node_tree AND bucket = node_bucket AND low <= rank AND rank < high"
    )
    left_siblings = F.filter("children", lambda child: child["high"] <= col("rank"))
    right_siblings = F.filter("children", lambda child: child["low"] > col("rank"))
    step = struct(
        array_join(left_siblings["digest"], "").alias("left"),
        array_join(right_siblings["digest"], "").alias("right"),
    )
    steps = collect_list(when(isnotnull("level"), struct("level", step.alias("step"))))
    other_cols = (name for name in entries.columns if name not in _BUCKET_KEYS)
    return (
        entries.join(ancestors.hint("merge"), join_condition, "left")
        .groupBy(*_BUCKET_KEYS, *other_cols)
        .agg(sort_array(steps)["step"].alias("proof"))
    )


def _join_with_leaves(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return ``(id, found, copies, leaf, tree, rank, listed)``, where ``found`` is the row hash."""
    layout = manifest.layout
    actual_df = df.select(
        _null_safe_key(layout.key).alias("id"), layout.leaf().alias("digest")
    )
    expected_df = manifest.leaves.select(
        _null_safe_key("id").alias("id"), "digest", "tree", "rank"
    )
    counts_df = materialize(
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy("id", "digest")
        .agg(
            count_if(isnull("rank")).alias("copies"),
            count("rank").alias("listed"),
            F.min(when(isnotnull("rank"), struct("tree", "rank"))).alias("place"),
        )
        .selectExpr(
            "id",
            "if(copies > 0, digest, NULL) AS found",
            "copies",
            "if(listed > 0, struct(digest AS leaf, place.tree, place.rank, listed), NULL) AS entry",
        )
    )
    is_new = isnull("entry")
    is_missing = isnull("found")
    unmatched_df = counts_df.filter(is_new | is_missing)
    changed_df = materialize(
        unmatched_df.groupBy("id")
        .agg(
            F.max("entry").alias("lost"),
            count("entry").alias("gone"),
            count("*").alias("n"),
        )
        .filter("gone = 1 AND n = 2")
        .select("id", "lost")
    )
    reconciled_df = (
        lookup_join(unmatched_df, changed_df, ["id"], "left", row_id="found")
        .filter(is_new | isnull("lost"))
        .select("id", "found", "copies", coalesce("entry", "lost"))
    )
    result_df = counts_df.filter(~is_new & ~is_missing).union(reconciled_df)
    return result_df.select("id", "found", "copies", "entry.*").fillna(0, ["listed"])


def _to_top_tree_leaves(groups: DataFrame) -> DataFrame:
    return groups.selectExpr(
        f"bigint({TOP_TREE_ID}) AS tree", "tree AS rank", "subroot"
    )


def _get_group_stats(groups: DataFrame) -> tuple[int, int]:
    """Return the number of groups and the size of the largest group."""
    return tuple(groups.selectExpr("count(*)", "coalesce(max(size), 0)").first())


def _bucket_for_rank(rank_col: str, band: int, layout: MerkleLayout) -> Column:
    return expr(f"{rank_col} div {layout.bucket_leaves(band)}").alias("bucket")


def _null_safe_key(col_name: str) -> Column:
    """Wrap a column in a struct with one ``value`` field, so that nulls match in joins."""
    return struct(col(col_name).alias("value"))


def _root_literal(manifest: Manifest) -> Column:
    return lit(manifest.root).cast("string").alias("root")


def _layout_to_dict(layout: MerkleLayout) -> dict:
    return asdict(layout) | {"fields": list(layout.fields)}


def _sha256_concat(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)
