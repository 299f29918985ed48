"""Jobs that extract authors' sentences, train trigram models, and generate and score text."""

import pkgutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailquarry.functions.sql import register_sql_functions
from mailquarry.operators import (
    corpus,
    generation,
    scoring,
    step_rules,
    trigrams,
    voices,
)
from mailquarry.plans.sizing import repartition_if_small
from mailquarry.sources import store
from mailquarry.sources.json_lines import parse_json_mail
from mailquarry.sources.mail import read_json_lines, read_mail
from mailquarry.sources.tables import SCHEMAS, read_validated, require_fields
from mailquarry.streaming.totals import TRIGRAM_COUNTS


def sentences_from_records(
    spark: SparkSession,
    mail_location: str,
    sender: str,
    signature: str,
    deviations: float = 1.0,
) -> DataFrame:
    """Extract the sentences before a sender's signature from messages with a high letter ratio."""
    author_mail = corpus.filter_by_sender(read_mail(spark, mail_location), sender)
    return corpus.extract_closing_sentences(
        author_mail.select("uuid", "body"), signature, deviations
    )


def sentences_from_json(
    spark: SparkSession, mail_location: str, sender_prefix: str, signature: str
) -> DataFrame:
    """Extract an author's sentences from JSON mail, excluding forwarded text and the signature."""
    return corpus.extract_authored_sentences(
        read_author_json(spark, mail_location, sender_prefix), signature
    )


def read_author_json(
    spark: SparkSession, mail_location: str, sender_prefix: str
) -> DataFrame:
    """Read ``(line_id, body)`` for JSON mail whose sender address starts with the prefix."""
    mail = parse_json_mail(repartition_if_small(read_json_lines(spark, mail_location)))
    return corpus.filter_by_sender_prefix(mail, sender_prefix).select("line_id", "body")


def register_author_view(
    spark: SparkSession,
    mail_location: str,
    sender_prefix: str,
    view: str = "author_mail",
) -> None:
    """Register an author's JSON mail as a ``(line_id, payload)`` temp view, plus the SQL UDFs."""
    author_mail = read_author_json(spark, mail_location, sender_prefix)
    author_mail.withColumnRenamed("body", "payload").createOrReplaceTempView(view)
    register_sql_functions(spark)


def train_from_records(
    spark: SparkSession,
    mail_location: str,
    sender: str,
    signature: str,
    model_location: str,
) -> str:
    """Train and save a trigram model on the output of ``sentences_from_records``."""
    sentences = sentences_from_records(spark, mail_location, sender, signature)
    return store.publish(trigrams.count_trigrams(sentences), model_location)


def train_from_json(
    spark: SparkSession,
    mail_location: str,
    sender_prefix: str,
    signature: str,
    model_location: str,
) -> str:
    """Train and save a trigram model on the output of ``sentences_from_json``."""
    sentences = sentences_from_json(spark, mail_location, sender_prefix, signature)
    return store.publish(trigrams.count_trigrams(sentences), model_location)


def read_model(spark: SparkSession, model_location: str) -> DataFrame:
    """Read a ``(w1, w2, w3, n)`` model saved by a batch or streaming training job."""
    model = store.load(spark, model_location)
    require_fields(model, [*trigrams.TRIGRAM_COLUMNS, "n"], model_location)
    return (
        TRIGRAM_COUNTS.read(spark, model_location)
        if "batch_id" in model.columns
        else model
    )


def train_owners(
    spark: SparkSession, mail_location: str, owners_location: str, models_location: str
) -> str:
    """Train and save a trigram model for each mailbox owner.

    The table is sorted by owner, so reading one owner's model skips the other row groups. This
    avoids the small files that partitioning by owner would create.
    """
    owners = read_validated(spark, owners_location, SCHEMAS["mailbox_owners"])
    models = voices.owner_trigrams(read_mail(spark, mail_location), owners)
    return store.publish(
        models.orderBy("user_name", *trigrams.TRIGRAM_COLUMNS), models_location
    )


def read_owner_model(
    spark: SparkSession, models_location: str, user_name: str
) -> DataFrame:
    """Read one owner's ``(w1, w2, w3, n)`` model from the output of ``train_owners``."""
    models = store.load(spark, models_location)
    return models.filter(col("user_name") == user_name).drop("user_name")


def generate_random(
    spark: SparkSession,
    model_location: str,
    prompts_location: str,
    seed: int,
    max_words: int = generation.MAX_WORDS,
) -> DataFrame:
    """Sample a random sentence from a saved model for each prompt."""
    prompts = read_validated(spark, prompts_location, SCHEMAS["sentence_prompts"])
    return generation.random_sentences(
        prompts, read_model(spark, model_location), seed, max_words
    )


def generate_greedy(
    spark: SparkSession,
    model_location: str,
    prompts_location: str,
    max_words: int = generation.MAX_WORDS,
) -> DataFrame:
    """Complete each prompt by greedy decoding with a saved model."""
    prompts = read_validated(spark, prompts_location, SCHEMAS["sentence_prompts"])
    return generation.greedy_sentences(
        prompts, read_model(spark, model_location), max_words
    )


def generate_with_rule(
    spark: SparkSession,
    model_location: str,
    prompts_location: str,
    rule: step_rules.StepRule | str,
    max_words: int = generation.MAX_WORDS,
) -> DataFrame:
    """Generate a sentence from a saved model for each prompt, using a next-word selection rule.

    The rule is never-reuse-trigram, likeliest-new-word, or a custom function, passed either
    directly or by name as module:function.
    """
    if isinstance(rule, str):
        rule = step_rules.RULES.get(rule) or pkgutil.resolve_name(rule)
    prompts = read_validated(spark, prompts_location, SCHEMAS["sentence_prompts"])
    return step_rules.generate_sentences_by_rule(
        prompts, read_model(spark, model_location), rule, max_words
    )


def score_sentences(
    spark: SparkSession, model_location: str, sentences_location: str
) -> DataFrame:
    """Compute the probability of each candidate sentence under a saved model."""
    sentences = read_validated(
        spark, sentences_location, SCHEMAS["candidate_sentences"]
    )
    return scoring.sentence_probability(sentences, read_model(spark, model_location))
