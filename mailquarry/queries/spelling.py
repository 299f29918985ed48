"""Queries that fuzzy-match misspelled words against the archive's vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.operators import spelling, tfidf
from mailquarry.queries.index import INDEXED
from mailquarry.sources.tables import read_table


def _fuzzy_match_sql(probe_expr: str, max_edits: int) -> str:
    # DuckDB counts edits in bytes. Terms are ASCII-only, so '?' can replace non-ASCII characters.
    return f"""
WITH {INDEXED},
near AS (
    SELECT probe_id, term, levenshtein(word, term)::INT AS distance, df
    FROM (SELECT probe_id, regexp_replace({probe_expr}, '[^ -~]', '?', 'g') AS word FROM term_probes)
    JOIN vocabulary ON abs(length(word) - length(term)) <= {max_edits}
    WHERE distance <= {max_edits})"""


def edit_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe word to all vocabulary terms within an edit distance of one."""
    probes_df = read_table(spark, data_dir, "term_probes")
    matches_df = spelling.edit_distance_join(
        probes_df, _build_vocabulary(spark, data_dir)
    )
    return matches_df.select("probe_id", "term", "distance")


EDIT_DISTANCE_JOIN_SQL = (
    f"{_fuzzy_match_sql('probe', 1)} SELECT probe_id, term, distance FROM near"
)


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each probe's closest term within two edits, breaking ties by document frequency."""
    probes_df = read_table(spark, data_dir, "term_probes")
    return spelling.suggest_spellings(
        probes_df, _build_vocabulary(spark, data_dir)
    ).drop("probe")


SPELLING_SUGGESTIONS_SQL = f"""{_fuzzy_match_sql("lower(replace(probe, chr(304), 'i?'))", 2)}
SELECT probe_id, term AS suggestion, distance, df
FROM term_probes LEFT JOIN near USING (probe_id)
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY distance, df DESC, term) = 1
"""


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms transitively connected by single edits, so searches can match misspellings."""
    return spelling.variant_groups(_build_vocabulary(spark, data_dir))


def _build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.vocabulary(
        tfidf.fit_weights(read_table(spark, data_dir, "mail_records"))
    )
