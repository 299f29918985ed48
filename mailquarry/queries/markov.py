"""Queries that train trigram models and use the author's model to generate and score sentences."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.jobs import authors
from mailquarry.operators import (
    chains,
    generation,
    scoring,
    step_rules,
    trigrams,
    voices,
)
from mailquarry.plans.checkpoints import new_temp_location
from mailquarry.queries import prose
from mailquarry.queries.parameters import AUTHOR, AUTHOR_PREFIX, SEED, SIGNATURE
from mailquarry.queries.sql_fragments import NON_SPACE, SPACE
from mailquarry.sources import store
from mailquarry.sources.tables import read_table, table_location


def _trigrams_sql(source_relation: str) -> str:
    return f"""
    SELECT id, unnest(padded[:-3]) AS w1, unnest(padded[2:-2]) AS w2, unnest(padded[3:]) AS w3
    FROM (SELECT id, ['', '']
                 || if(sentence = '' OR regexp_matches(sentence, '^{SPACE}+{NON_SPACE}'), [''], [])
                 || regexp_extract_all(sentence, '{NON_SPACE}+') || ['', ''] AS padded
          FROM {source_relation} WHERE sentence IS NOT NULL)"""


def _trained_model_sql(sentence_ctes: str, condition: str = "true") -> str:
    return f"""
WITH RECURSIVE {sentence_ctes},
trigrams AS ({_trigrams_sql(f"(FROM sentences WHERE {condition})")}),
model AS MATERIALIZED (SELECT w1, w2, w3, count(*) AS n FROM trigrams GROUP BY ALL)"""


_AUTHOR_MODEL = f"""{_trained_model_sql(prose.JSON_SENTENCES)},
steps AS (SELECT *, (sum(n) OVER (PARTITION BY w1, w2))::BIGINT AS total FROM model),
likeliest AS MATERIALIZED (
    SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY n DESC, w3) = 1),
asked AS ({_trigrams_sql("candidate_sentences candidates(id, sentence)")})"""


def markov_train_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the author's trigram model on the JSON mail, save it and read it back."""
    return authors.read_model(spark, _train_and_save_model(spark, data_dir))


MARKOV_TRAIN_JSON_SQL = f"{_AUTHOR_MODEL} SELECT * FROM model"


def markov_train_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the author's model on the mail records, save it and list each state's successors."""
    mail_path = table_location(data_dir, "mail_records")
    model_path = new_temp_location(spark)
    authors.train_from_records(spark, mail_path, AUTHOR, SIGNATURE, model_path)
    return trigrams.successor_lists(authors.read_model(spark, model_path))


MARKOV_TRAIN_AVRO_SQL = f"""{_trained_model_sql(prose.RECORD_SENTENCES, f"sentence <> '{SIGNATURE}'")}
SELECT w1, w2, list(w3 ORDER BY w3) AS next_words, list(n ORDER BY w3) AS counts,
       sum(n)::BIGINT AS total
FROM model GROUP BY w1, w2
"""


def owner_markov_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one trigram model per mailbox owner, and read them all back."""
    mail_path = table_location(data_dir, "mail_records")
    models_path = new_temp_location(spark)
    authors.train_owners(
        spark, mail_path, table_location(data_dir, "mailbox_owners"), models_path
    )
    return store.load(spark, models_path, f"user_name STRING, {trigrams.MODEL_SCHEMA}")


OWNER_MARKOV_MODELS_SQL = f"""{_trained_model_sql(prose.OWNER_SENTENCES)}
SELECT id AS user_name, w1, w2, w3, count(*) AS n FROM trigrams GROUP BY ALL
"""


def markov_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each owner's model with leave-one-out cross-validation over their messages."""
    mail = read_table(spark, data_dir, "mail_records")
    return voices.owner_holdout_scores(
        mail, read_table(spark, data_dir, "mailbox_owners")
    )


MARKOV_HOLDOUT_CHECK_SQL = f"""
WITH {prose.DISTINCT_OWNER_SENTENCES},
uses AS (
    SELECT id[1][1] AS user_name, id[1][2] AS text_id, id[2] AS pos, w1, w2, w3
    FROM ({_trigrams_sql("(SELECT (s.id, pos) AS id, sentence FROM sentences s)")})),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY user_name, w1, w2, w3)
              - count(*) OVER (PARTITION BY user_name, text_id, w1, w2, w3) AS n,
           count(*) OVER (PARTITION BY user_name, w1, w2)
           - count(*) OVER (PARTITION BY user_name, text_id, w1, w2) AS total
    FROM uses),
per_sentence AS (
    SELECT user_name, text_id, count(*) AS size, count(*) FILTER (n = 0) AS unseen,
           sum(ln(nullif(n, 0) / total)) AS log_chance
    FROM judged GROUP BY user_name, text_id, pos)
SELECT user_name, count(DISTINCT text_id) AS texts, count(*) AS sentences,
       sum(size)::BIGINT AS trigrams, sum(unseen)::BIGINT AS unseen_trigrams,
       count(*) FILTER (unseen = 0) AS scored_sentences,
       exp(-sum(log_chance) FILTER (unseen = 0) / sum(size) FILTER (unseen = 0)) AS perplexity
FROM per_sentence GROUP BY user_name
"""


def archive_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentence trigrams across the whole archive to build one model for all senders."""
    return trigrams.count_trigrams(prose.split_sentences(spark, data_dir))


ARCHIVE_TRIGRAM_COUNTS_SQL = (
    f"{_trained_model_sql(prose.ARCHIVE_SENTENCES)} SELECT * FROM model"
)


def top_start_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that most frequently start the author's sentences."""
    return trigrams.top_start_words(_build_model(spark, data_dir))


TOP_START_WORDS_SQL = f"""{_AUTHOR_MODEL}
SELECT (row_number() OVER (ORDER BY n DESC, w3))::INT AS rank, w3 AS word, n
FROM model WHERE w1 = '' AND w2 = '' QUALIFY rank <= 10
"""


def most_likely_next_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table with the most frequent successor of each two-word state."""
    return trigrams.most_likely_words(_build_model(spark, data_dir))


MOST_LIKELY_NEXT_WORD_SQL = f"{_AUTHOR_MODEL} SELECT * FROM likeliest"


def transition_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author model's transitions with probabilities and cumulative count intervals."""
    return trigrams.transition_distribution(markov_train_json(spark, data_dir))


TRANSITION_DISTRIBUTION_SQL = f"""{_AUTHOR_MODEL}
SELECT w1, w2, w3, n, n / total AS probability, (sum(n) OVER so_far - n)::BIGINT AS low,
       (sum(n) OVER so_far)::BIGINT AS high
FROM steps WINDOW so_far AS (PARTITION BY w1, w2 ORDER BY w3)
"""


def random_next_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the next word for each prompt, weighted by the author's trigram frequencies."""
    prompts = read_table(spark, data_dir, "sentence_prompts")
    return generation.random_next_words(
        prompts, markov_train_json(spark, data_dir), SEED
    )


def generate_random_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a sentence for each prompt by sampling from the author's model."""
    prompts_path = table_location(data_dir, "sentence_prompts")
    return authors.generate_random(
        spark, _train_and_save_model(spark, data_dir), prompts_path, SEED
    )


def generate_greedy_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each prompt by greedy decoding with the author's model."""
    prompts_path = table_location(data_dir, "sentence_prompts")
    return authors.generate_greedy(
        spark, _train_and_save_model(spark, data_dir), prompts_path
    ).drop(*trigrams.STATE_COLUMNS)


GENERATE_GREEDY_SENTENCES_SQL = f"""{_AUTHOR_MODEL},
walks AS (
    SELECT prompt_id, w1, w2, w2 AS sentence, 0 AS n_words
    FROM sentence_prompts SEMI JOIN likeliest USING (w1, w2)
    UNION ALL
    SELECT prompt_id, w2, w3, concat_ws(' ', nullif(sentence, ''), w3), n_words + 1
    FROM walks JOIN likeliest USING (w1, w2) WHERE w3 <> '' AND n_words < 30)
SELECT prompt_id, arg_max(sentence, n_words) AS sentence, coalesce(max(n_words), 0) AS n_words,
       CASE WHEN max(n_words) = 30 THEN 'limit' WHEN max(n_words) < 30 THEN 'end'
            ELSE 'unknown_state' END AS stop_reason
FROM sentence_prompts LEFT JOIN walks USING (prompt_id) GROUP BY prompt_id
"""


def generate_with_step_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each prompt by deterministic weighted selection, without repeating a trigram."""
    model_path = _train_and_save_model(spark, data_dir)
    prompts_path = table_location(data_dir, "sentence_prompts")
    generated = authors.generate_with_rule(
        spark, model_path, prompts_path, step_rules.never_reuse_trigram
    )
    return generated.drop(*trigrams.STATE_COLUMNS)


GENERATE_WITH_STEP_RULE_SQL = f"""{_AUTHOR_MODEL},
walks AS (
    SELECT prompt_id, w1, w2, w2 AS sentence, 0 AS n_words, []::VARCHAR[][] AS taken, false AS ended
    FROM sentence_prompts SEMI JOIN model USING (w1, w2)
    UNION ALL
    SELECT prompt_id, w2, w3, concat_ws(' ', nullif(sentence, ''), nullif(w3, '')),
           n_words + (w3 <> '')::INT, list_append(taken, [w1, w2, w3]), w3 = ''
    FROM (SELECT *, sum(n) OVER (PARTITION BY prompt_id ORDER BY w3) AS high,
                 sum(n) OVER (PARTITION BY prompt_id) AS total
          FROM walks JOIN model USING (w1, w2)
          WHERE NOT ended AND n_words < 30 AND NOT list_contains(taken, [w1, w2, w3]))
    WHERE (prompt_id % total + total) % total BETWEEN high - n AND high - 1)
SELECT prompt_id, arg_max(sentence, n_words) AS sentence, coalesce(max(n_words), 0) AS n_words,
       CASE WHEN bool_or(ended) THEN 'end' WHEN max(n_words) = 30 THEN 'limit'
            WHEN max(n_words) < 30 THEN 'stuck' ELSE 'unknown_state' END AS stop_reason
FROM sentence_prompts LEFT JOIN walks USING (prompt_id) GROUP BY prompt_id
"""


def most_probable_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each prompt's most probable full completion, which greedy decoding can miss."""
    prompts = read_table(spark, data_dir, "sentence_prompts")
    completions = chains.most_probable_completions(
        prompts, markov_train_json(spark, data_dir)
    )
    return completions.drop(*trigrams.STATE_COLUMNS)


def sentence_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each candidate sentence under the author's model."""
    candidates = read_table(spark, data_dir, "candidate_sentences")
    return scoring.sentence_probability(candidates, markov_train_json(spark, data_dir))


SENTENCE_PROBABILITY_SQL = f"""{_AUTHOR_MODEL},
sums AS (
    SELECT id AS sentence_id, count(*)::INT AS n_trigrams, (count(*) - count(n))::INT AS n_unseen,
           CASE WHEN n_unseen = 0 THEN sum(ln(n / total)) END AS log_probability,
           if(exp(log_probability) >= 1e-300, exp(log_probability), 0) AS probability
    FROM asked LEFT JOIN steps USING (w1, w2, w3) GROUP BY id)
SELECT sentence_id, n_trigrams, n_unseen, probability, log_probability
FROM candidate_sentences LEFT JOIN sums USING (sentence_id)
"""


def smoothed_sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate sentence under the author's model, with smoothing for unseen n-grams."""
    candidates = read_table(spark, data_dir, "candidate_sentences")
    return scoring.smoothed_scores(candidates, markov_train_json(spark, data_dir))


SMOOTHED_SENTENCE_SCORES_SQL = f"""{_AUTHOR_MODEL},
estimates AS (
    SELECT id, (1 + coalesce(n1, 0)) / size AS p1, coalesce(coalesce(n2, 0) / t2, p1) AS p2,
           coalesce(coalesce(n, 0) / t3, p2) AS p3
    FROM (SELECT *, (SELECT coalesce(sum(n), 0) + count(DISTINCT w3) + 1 FROM model) AS size
          FROM asked)
    LEFT JOIN model USING (w1, w2, w3)
    LEFT JOIN (SELECT w1, w2, sum(n) AS t3 FROM model GROUP BY ALL) USING (w1, w2)
    LEFT JOIN (SELECT w2, w3, sum(n) AS n2 FROM model GROUP BY ALL) USING (w2, w3)
    LEFT JOIN (SELECT w2, sum(n) AS t2 FROM model GROUP BY ALL) USING (w2)
    LEFT JOIN (SELECT w3, sum(n) AS n1 FROM model GROUP BY ALL) USING (w3)),
sums AS (
    SELECT id AS sentence_id, count(*)::INT AS n_trigrams,
           sum(ln((p1 + p2 + p3) / 3)) AS log_probability
    FROM estimates GROUP BY id)
SELECT sentence_id, n_trigrams, log_probability, exp(-log_probability / n_trigrams) AS perplexity
FROM candidate_sentences LEFT JOIN sums USING (sentence_id)
"""


def markov_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sentence length distribution of the author's model, up to 30 words."""
    return chains.length_distribution(markov_train_json(spark, data_dir))


def markov_expected_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected number of remaining words from each state of the author's model."""
    return chains.expected_length(markov_train_json(spark, data_dir))


def greedy_loop_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether greedy decoding from each state terminates or enters a cycle."""
    return chains.detect_greedy_loops(_build_model(spark, data_dir))


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    json_path = table_location(data_dir, "mail_json")
    model_path = new_temp_location(spark)
    authors.train_from_json(spark, json_path, AUTHOR_PREFIX, SIGNATURE, model_path)
    return model_path


def _build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return trigrams.count_trigrams(prose.author_sentences_json(spark, data_dir))
