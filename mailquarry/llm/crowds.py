"""Count the links in dense near-duplicate clusters exactly, without comparing most pairs.

A cluster is identified by the ``crowd`` column. Its *core* is the set of shingles found in more
than half of its texts. Two texts that are missing m and m' of the c core shingles and have e and e'
extra shingles have a Jaccard similarity of at least (c - m - m') / (c + e + e'). This meets a
threshold t whenever both are *inner* texts, which satisfy 2 (m + t e) <= (1 - t) c. All inner texts
are therefore linked to each other and only need to be counted.

The remaining pairs are compared in one dedicated bucket per cluster, instead of once in nearly
every band.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, xxhash64

from mailquarry.llm import buckets
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.graphs import connected_components
from mailquarry.plans.joins import lookup_join

# Band of a cluster's dedicated bucket. It sorts before all other bands, so its pairs are never
# skipped as duplicates of an earlier band.
CLUSTER_BAND = -1


def find_dense_clusters(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(fingerprint, room, crowd, is_inner)`` for texts close to their cluster's core.

    ``members`` are the members of oversized buckets, and ``shingles`` has columns
    ``(fingerprint, size, shingle)``. Texts too far from the core to share many buckets with the
    rest are excluded, and are compared band by band as usual.
    """
    clustered = materialize(_cluster_by_shared_buckets(members))
    cluster_sizes = materialize(
        clustered.groupBy("crowd").agg(count("*").alias("texts"))
    )
    member_shingles = shingles.join(clustered.hint("merge"), "fingerprint")
    doc_freqs = member_shingles.groupBy("crowd", "shingle").agg(
        count("*").alias("holders")
    )
    doc_freqs = lookup_join(doc_freqs, cluster_sizes, ["crowd"], census=cluster_sizes)
    core_shingles = materialize(doc_freqs.filter("2 * holders > texts").drop("texts"))
    overlaps = (
        lookup_join(
            member_shingles,
            core_shingles,
            ["crowd", "shingle"],
            "semi",
            census=core_shingles,
        )
        .groupBy("fingerprint", "room", "crowd", "size")
        .agg(count("*").alias("shared"))
    )
    core_sizes = materialize(
        core_shingles.groupBy("crowd").agg(count("*").alias("core"))
    )
    num_missing = col("core") - col("shared")
    num_extra = col("size") - col("shared")
    # The epsilon ensures that a text exactly on the bound is compared, regardless of rounding.
    is_inner = 2 * (num_missing + threshold * num_extra) < (1 - threshold - 1e-9) * col(
        "core"
    )
    return (
        lookup_join(overlaps, core_sizes, ["crowd"], census=cluster_sizes)
        .filter(col("shared") >= threshold**2 * (col("core") + num_extra))
        .select("fingerprint", "room", "crowd", is_inner.alias("is_inner"))
    )


def build_inner_links(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(fingerprint, root, linked)``, counting links among each cluster's inner texts."""
    inner_texts = materialize(
        clusters.filter("is_inner").join(texts, "fingerprint").drop("signature")
    )
    totals = materialize(
        inner_texts.groupBy("crowd").agg(
            count("*").alias("texts"),
            F.min("fingerprint").alias("root"),
            F.sum("copies").alias("documents"),
        )
    )
    with_totals = lookup_join(
        inner_texts, totals, ["crowd"], census=totals.select("crowd", "texts")
    )
    return with_totals.filter("texts > 1").selectExpr(
        "fingerprint", "root", "documents - copies"
    )


def assign_remaining_tiles(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign tiles for the pairs in the given buckets and clusters, except inner-inner pairs."""
    band_members = members.join(
        clusters.select("fingerprint", "crowd"), "fingerprint", "left"
    )
    cluster_members = clusters.selectExpr(
        "fingerprint",
        "room",
        f"{CLUSTER_BAND} AS band",
        "crowd AS bucket",
        "if(is_inner, crowd, NULL) AS crowd",
    )
    all_members = band_members.unionByName(
        buckets.join_bucket_members(
            cluster_members, buckets.find_candidate_buckets(cluster_members)
        )
    )
    component = coalesce("crowd", xxhash64("fingerprint"))
    return buckets.assign_cross_component_tiles(
        materialize(all_members.withColumn("component", component))
    )


def _cluster_by_shared_buckets(members: DataFrame) -> DataFrame:
    """Assign the same ``crowd`` ID to all texts transitively connected by shared buckets."""
    bucket_id = xxhash64(*buckets.BUCKET_KEYS)
    texts = materialize(
        members.groupBy("fingerprint", "room").agg(
            F.min(bucket_id).alias("node"), collect_list(bucket_id).alias("buckets")
        )
    )
    components = connected_components(
        texts.selectExpr("node AS a", "explode(buckets) AS b")
    )
    joined = lookup_join(
        texts.drop("buckets"), components, ["node"], "left", row_id="fingerprint"
    )
    return joined.selectExpr(
        "fingerprint", "room", "coalesce(component, node) AS crowd"
    )
