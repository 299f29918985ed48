"""Classify mail by author or folder based on its body.

The classifier is naive Bayes over the distinct tokens of a body, with each label's token
frequencies smoothed towards the global frequencies. With this smoothing, a token only contributes
to the labels it was seen with, so the model is a sparse table and prediction is a single join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    posexplode_outer,
    rint,
    struct,
    when,
    zeroifnull,
)

from mailquarry.functions.fields import folder_name
from mailquarry.functions.text import tokens
from mailquarry.operators.records import deduplicate_messages
from mailquarry.operators.senders import top_senders
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sieve import apply_bloom_filter
from mailquarry.plans.sizing import repartition_if_small

# Interpolation weight of the global token frequencies in each label's smoothed frequencies.
SMOOTHING = 0.7

CLASSIFIER_SCHEMA = "term STRING, label STRING, weight BIGINT, df BIGINT"


@dataclass(frozen=True)
class Classifier:
    """A naive Bayes text classifier.

    ``evidence`` has columns ``(term, label, weight, df)`` and ``labels`` has ``(label, prior)``.
    """

    evidence: DataFrame
    labels: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, smoothing: float = SMOOTHING) -> "Classifier":
        """Train a classifier on ``(label, body)`` rows."""
        exploded_terms = posexplode_outer(_distinct_tokens()).alias("place", "term")
        term_counts = materialize(
            examples.select("label", exploded_terms)
            .groupBy("label", "term")
            .agg(
                count("term").alias("n"),
                count_if(zeroifnull("place") == 0).alias("firsts"),
            )
        )
        labels = materialize(
            term_counts.groupBy("label").agg(
                F.sum("n").alias("size"),
                _to_fixed_point(log(F.sum("firsts"))).alias("prior"),
            )
        )
        doc_freq = F.sum("n").over(Window.partitionBy("term"))
        lift = (col("n") / col("size")) / (
            doc_freq / labels.agg(F.sum("size")).scalar()
        )
        weight = _to_fixed_point(log1p((1 - smoothing) / smoothing * lift))
        term_weights = lookup_join(
            term_counts.dropna(subset="term"), labels, ["label"]
        ).select("term", "label", weight.alias("weight"), doc_freq.alias("df"))
        return cls(materialize(term_weights), labels.drop("size"))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Classifier":
        """Load a classifier from the output of ``as_table``."""
        priors = table.filter(col("term").isNull()).selectExpr(
            "label", "weight AS prior"
        )
        return cls(table.dropna(subset="term"), materialize(priors))

    def as_table(self) -> DataFrame:
        """Serialize the classifier to one table, storing priors as weights with a null term."""
        priors = self.labels.withColumnRenamed("prior", "weight")
        return self.evidence.unionByName(priors, allowMissingColumns=True)

    def predict(
        self, mail: DataFrame, *columns: str, id_column: str = "uuid"
    ) -> DataFrame:
        """Return the id, the given columns and the ``predicted`` label of each distinct message.

        Only labels seen with at least one of the body's tokens are candidates. A body with no known
        token gets the most common label, and a null body gets a null prediction.
        """
        bodies = deduplicate_messages(mail, "body", id_column=id_column)
        terms = bodies.select(id_column, explode(_distinct_tokens()).alias("term"))
        scores = (
            lookup_join(
                terms,
                self.evidence,
                ["term"],
                census=self.evidence.select("term", "df"),
            )
            .groupBy(id_column, "label")
            .agg(F.sum("weight").alias("support"))
        )
        best_labels = (
            lookup_join(
                scores,
                self.labels,
                ["label"],
                census=self.evidence.select("label", "df"),
            )
            .groupBy(id_column)
            .agg(_best_label(col("prior") + col("support")).alias("best"))
        )
        most_common = self.labels.agg(_best_label(col("prior"))).scalar()
        predicted = when(col("has_body"), coalesce("best", most_common)["label"])
        flagged_mail = mail.withColumn("has_body", col("body").isNotNull())
        return (
            deduplicate_messages(
                flagged_mail, "has_body", *columns, id_column=id_column
            )
            .join(best_labels, id_column, "left")
            .select(id_column, *columns, predicted.alias("predicted"))
        )


def learn_authors(mail: DataFrame, num_authors: int = 5) -> Classifier:
    """Train a classifier whose labels are the archive's most active senders."""
    active_senders = broadcast(materialize(top_senders(mail, num_authors)))
    examples = repartition_if_small(mail).join(active_senders, "sender", "semi")
    return Classifier.train(examples.select(col("sender").alias("label"), "body"))


def learn_folders(mail: DataFrame, prefix: str = "projects/") -> Classifier:
    """Train a classifier whose labels are the folder names that start with ``prefix``."""
    examples = repartition_if_small(mail.filter(folder_name().startswith(prefix)))
    return Classifier.train(examples.select(folder_name().alias("label"), "body"))


def classify_deliveries(
    classifier: Classifier, mail: DataFrame, deliveries: DataFrame, label: Column
) -> DataFrame:
    """Predict a label for each distinct delivery and return it with the true ``label``.

    Returns ``(arrival_id, label, held_out, predicted)``. A held-out delivery is valid for
    evaluation: it has a body and a known label, and is not in the training set ``mail``.
    """
    labelled = deliveries.withColumn("label", label)
    archived_ids = apply_bloom_filter(mail.select("uuid"), deliveries.select("uuid"))

    result = classifier.predict(labelled, "uuid", "label", id_column="arrival_id")
    for flag, key, lookup in (
        ("is_archived", "uuid", materialize(archived_ids.distinct())),
        ("is_known", "label", classifier.labels),
    ):
        flags = lookup.select(key, lit(True).alias(flag))
        result = lookup_join(
            result, flags, [key], "left", census=labelled.select(key, lit(1))
        )
    held_out = "is_known IS NOT NULL AND is_archived IS NULL AND predicted IS NOT NULL AS held_out"
    return result.selectExpr("arrival_id", "label", held_out, "predicted")


def _distinct_tokens() -> Column:
    return array_distinct(tokens("body"))


def _to_fixed_point(value: Column) -> Column:
    """Convert to integer millionths.

    Integer sums do not depend on summation order, so identical bodies get identical labels.
    """
    return rint(value * 1e6).cast("long")


def _best_label(score: Column) -> Column:
    """Aggregate to the ``(cost, label)`` struct with the highest score, i.e. the lowest cost."""
    return F.min(struct((-score).alias("cost"), "label"))
