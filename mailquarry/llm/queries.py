"""Queries that run each operator on a full corpus table, as functions of ``(spark, data_dir)``.

The operators return texts, spans and files. These queries summarize them as one narrow row per
input row, for reports and audits. Some are followed by the DuckDB SQL they are tested against.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha1,
    sha2,
    size,
    struct,
    substr,
    transform,
)

from mailquarry.llm import settings, stages
from mailquarry.llm.decontamination import detect_contamination
from mailquarry.llm.jaccard_join import assign_duplicate_classes
from mailquarry.llm.language_id import (
    count_ngrams,
    identify_languages,
    build_language_model,
)
from mailquarry.llm.quality_classifier import score_quality
from mailquarry.llm.quality_rules import measure_boilerplate, add_text_statistics
from mailquarry.llm.secret_scan import PATTERNS, scan_secrets
from mailquarry.llm.tables import read_corpus
from mailquarry.llm.token_counts import count_tokens, read_vocabulary
from mailquarry.llm.token_files import read_documents, write_token_files
from mailquarry.llm.token_ids import Encoding
from mailquarry.llm.url_filter import (
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from mailquarry.llm.warc_reader import read_index, read_records, resolve_revisits
from mailquarry.llm.warc_writer import RECORD_PREFIX, write_packages
from mailquarry.plans.checkpoints import materialize, new_temp_location
from mailquarry.plans.sizing import repartition_if_small
from mailquarry.sources import files


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site ``rule``, then by blocked ``pattern``. Default to allow."""
    sites_df = _create_literal_df(spark, settings.SITE_RULES, "host", "path", "verdict")
    blocked_rows = [(pattern, "block") for pattern in settings.BLOCKED_PATTERNS]
    patterns_df = _create_literal_df(spark, blocked_rows, "pattern", "verdict")
    rules_df = compile_site_rules(sites_df).union(compile_pattern_rules(patterns_df))
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, rules_df).selectExpr(
        "page_id",
        "host",
        "path",
        "if(rule_kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(rule_kind = 'pattern', rule, NULL) AS pattern",
    )


SITE_RULE_OF_PAGE_SQL = """
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
           ('com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
) AS rule
FROM parts p
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents it is linked to."""
    return assign_duplicate_classes(_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    docs = _documents(spark, data_dir)
    return score_quality(
        docs, stages.train_corpus_quality_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        stages.held_out(*settings.QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= settings.MIN_QUALITY).cast("int").alias("predicted"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that the mix recipe samples in each epoch."""
    docs = read_corpus(spark, data_dir, "documents")
    return stages.draw_training_mix(spark, docs, data_dir).drop("text", "n_chars")


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's words and tokens. The default vocabulary is read from TOKENIZER_DIR."""
    vocabulary_path = vocabulary or _resolve_vocabulary_path(settings.VOCABULARY_FILE)
    counts_df = count_tokens(
        _documents(spark, data_dir), *read_vocabulary(spark, vocabulary_path)
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report each resolved payload's size and hash."""
    packages = write_packages(
        read_corpus(spark, data_dir, "pages"), new_temp_location(spark)
    )
    payload_stats_df = read_records(read_index(packages)).select(
        "record_id",
        "record_type",
        "refers_to",
        "digest",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    return resolve_revisits(
        materialize(payload_stats_df), ["payload_bytes", "payload_digest"]
    ).select(
        _parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which has the highest coverage."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return detect_contamination(docs, read_corpus(spark, data_dir, "benchmark")).drop(
        "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and spans, training without the held-out documents."""
    docs = _documents(spark, data_dir)
    is_held_out = stages.held_out(*settings.LANGUAGE_HOLDOUT)
    model = build_language_model(count_ngrams(docs.filter(~is_held_out)))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with regex match counts and checksum."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return concat_ws(",", spans)

    return scan_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as ``kept`` unless it is too short, repetitive or mostly boilerplate."""
    is_too_short = col("n_words") < settings.MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > settings.MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    return measure_boilerplate(add_text_statistics(_documents(spark, data_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (is_too_short | is_repetitive).alias("base_failed"),
        (~(is_too_short | is_repetitive | col("depleted"))).alias("kept"),
        "removed_lines",
        "removed_words",
    )


RULE_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           doc_id = min(doc_id) OVER (PARTITION BY source, text) AS is_first
    FROM documents
), lines AS (
    SELECT doc_id, source, md5(body) AS content, is_first, number, line,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                              '[^\x20\x09-\x0D]+') AS plain
    FROM (SELECT *, unnest(string_split(body, chr(10))) AS line,
                 generate_subscripts(string_split(body, chr(10)), 1) AS number FROM docs)
    WHERE len(plain) > 0
), keyed AS (
    SELECT *, unnest(if(len(plain) > 2, [[plain]], [[before, plain], [plain, behind]])) AS key
    FROM (SELECT *, lag(plain) OVER own AS before, lead(plain) OVER own AS behind
          FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY number))
), over_limit AS (
    SELECT DISTINCT doc_id, number, true AS frequent FROM keyed WHERE list_count(key) = len(key)
    WINDOW alike AS (PARTITION BY source, key)
    QUALIFY if(is_first, count(DISTINCT content) OVER alike, count(DISTINCT doc_id) OVER alike) > 5
), judged AS (
    FROM lines LEFT JOIN over_limit USING (doc_id, number)
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS again, count_if(frequent) AS gone,
           sum(len(plain)) FILTER (frequent) AS lost
    FROM judged GROUP BY doc_id
), windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - 6),
        lambda i: {'start': i, 'run': array_to_string(words[i:i + 7], ' ')}), recursive := true)
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS r(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(again, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(n_words - lost >= greatest(10, 0.25 * n_words), true) AS kept,
       coalesce(gone, 0)::BIGINT AS removed_lines, coalesce(lost, 0)::BIGINT AS removed_words
FROM docs LEFT JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back each one's offset, length and checksum."""
    tokenizer_json = files.read_bytes(
        spark, _resolve_vocabulary_path(settings.TOKENIZER_FILE)
    ).decode()
    encoding = Encoding(tokenizer_json, settings.END_OF_DOCUMENT, by_words=True)
    docs = read_corpus(spark, data_dir, "documents")
    segments = write_token_files(docs, encoding, new_temp_location(spark))
    return read_documents(segments, as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _resolve_vocabulary_path(name: str) -> str:
    env_var = settings.VOCABULARY_DIR_ENV_VAR
    if not os.environ.get(env_var):
        raise FileNotFoundError(f"Set {env_var} to the folder that holds {name}")
    folder = os.environ[env_var]
    return files.child(
        f"file:{os.path.abspath(folder)}" if os.path.isdir(folder) else folder, name
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "documents"))


def _create_literal_df(
    spark: SparkSession, rows: list | tuple, *columns: str
) -> DataFrame:
    """Embed the rows in the query plan as literals, so reading them starts no Python worker."""
    structs = (
        struct(*(lit(value).alias(name) for value, name in zip(row, columns)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def _parse_page_id(record_id: str) -> Column:
    return substr(record_id, lit(len(RECORD_PREFIX) + 1)).try_cast("long")
