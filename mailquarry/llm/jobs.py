"""Jobs that each apply one operator to stored tables, invoked by ``python -m mailquarry.llm``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from mailquarry.llm import (
    decontamination,
    hard_negatives,
    jaccard_join,
    language_id,
    merkle,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    token_counts,
    token_files,
    url_filter,
    warc_reader,
    warc_writer,
)
from mailquarry.llm.token_ids import Encoding
from mailquarry.plans.checkpoints import materialize
from mailquarry.sources import files, store


def filter_urls(
    spark: SparkSession, pages: str, sites: str, patterns: str | None = None
) -> DataFrame:
    """Classify page URLs using rule tables of (host, path, verdict) and (pattern, verdict)."""
    rules = url_filter.compile_site_rules(store.load(spark, sites))
    if patterns:
        rules = rules.union(
            url_filter.compile_pattern_rules(store.load(spark, patterns))
        )
    return url_filter.classify_urls(store.load(spark, pages), rules)


def archive_pages(spark: SparkSession, pages: str, archive: str) -> DataFrame:
    """Write pages as WARC records in ZIP packages and list the packages."""
    return warc_writer.write_packages(store.load(spark, pages), archive)


def read_archive(spark: SparkSession, archive: str, url_prefix: str = "") -> DataFrame:
    """Read WARC records matching a URL prefix from ZIP packages, resolving revisit payloads."""
    index = materialize(
        warc_reader.read_index(warc_reader.find_packages(spark, archive))
    )
    matching = index.filter(coalesce("url", lit("")).startswith(url_prefix))
    return warc_reader.read_with_payloads(matching, index)


def clean_lines(spark: SparkSession, documents: str, host: str = "source") -> DataFrame:
    """Remove each host's boilerplate lines and drop documents with too little text remaining."""
    cleaned = quality_rules.remove_boilerplate(store.load(spark, documents), host=host)
    filtered = cleaned.filter("NOT depleted").withColumn("text", col("clean_text"))
    return filtered.drop("clean_text", "depleted")


def learn_languages(spark: SparkSession, documents: str, model: str) -> str:
    """Compute and store n-gram counts for the documents that have a language label."""
    return store.publish(language_id.count_ngrams(store.load(spark, documents)), model)


def label_languages(spark: SparkSession, model: str, documents: str) -> DataFrame:
    """Identify the language of each document and its spans using stored n-gram counts."""
    language_model = language_id.build_language_model(store.load(spark, model))
    return language_id.identify_languages(store.load(spark, documents), language_model)


def learn_quality(spark: SparkSession, documents: str, labels: str, model: str) -> str:
    """Train a quality classifier on labelled documents and store it."""
    classifier = quality_classifier.fit_quality_model(
        store.load(spark, documents), store.load(spark, labels)
    )
    return store.publish(
        quality_classifier.model_to_dataframe(spark, classifier), model
    )


def score_quality(spark: SparkSession, model: str, documents: str) -> DataFrame:
    """Score the documents using a stored quality classifier."""
    classifier = quality_classifier.model_from_dataframe(store.load(spark, model))
    return quality_classifier.score_quality(store.load(spark, documents), classifier)


def find_duplicates(
    spark: SparkSession, documents: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    similarity = jaccard_join.SimilarityConfig(threshold)
    return jaccard_join.assign_duplicate_classes(
        store.load(spark, documents), similarity
    )


def find_leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    coverage: float = 0.5,
    tokens: int = 25,
) -> DataFrame:
    """List the benchmark items found in each document, with the tiles that cover them."""
    tables = store.load(spark, documents), store.load(spark, benchmark)
    config = decontamination.TilingConfig(min_coverage=coverage, min_tokens=tokens)
    return decontamination.find_leaks(*tables, config)


def redact_secrets(spark: SparkSession, documents: str) -> DataFrame:
    """Replace credentials in the documents with a redaction marker."""
    return secret_scan.redact_secrets(store.load(spark, documents))


def count_tokens(spark: SparkSession, documents: str, vocabulary: str) -> DataFrame:
    """Count each document's WordPiece tokens using a vocabulary file."""
    compiled_vocab = token_counts.read_vocabulary(spark, vocabulary)
    return token_counts.count_tokens(store.load(spark, documents), *compiled_vocab)


def mix_sources(
    spark: SparkSession, documents: str, recipe: str, tokens: str = "n_tokens"
) -> DataFrame:
    """Sample a training mix from documents with token counts, using a local JSON recipe file."""
    return mixing.mix_sources(
        store.load(spark, documents), mixing.read_recipe(recipe), col(tokens)
    )


def mine_negatives(
    spark: SparkSession,
    embeddings: str,
    anchors: str,
    positives: int = 5,
    negatives: int = 10,
) -> DataFrame:
    """Find positives and hard negatives for the embeddings that match a SQL predicate."""
    config = hard_negatives.MiningConfig(positives, negatives)
    return hard_negatives.mine_negatives(
        store.load(spark, embeddings), expr(anchors), config
    )


def build_manifest(
    spark: SparkSession,
    dataset: str,
    manifest: str,
    fields: Sequence[str] = merkle.MerkleLayout.fields,
    key: str = merkle.MerkleLayout.key,
    group: str = merkle.MerkleLayout.group,
) -> str | None:
    """Build and store a dataset's Merkle manifest, and return its root hash."""
    new_manifest = merkle.build_manifest(
        store.load(spark, dataset), merkle.MerkleLayout(fields, key, group)
    )
    merkle.store_manifest(new_manifest, manifest)
    return new_manifest.root


def prove_rows(spark: SparkSession, manifest: str, keys: Sequence[str]) -> DataFrame:
    """Return Merkle inclusion proofs for the manifest's rows with the given keys."""
    stored = merkle.load_manifest(spark, manifest)
    key_literals = [lit(key).cast(stored.leaves.schema["id"].dataType) for key in keys]
    return merkle.build_inclusion_proofs(
        stored, stored.leaves.filter(col("id").isin(key_literals))
    )


def audit_dataset(spark: SparkSession, dataset: str, manifest: str) -> DataFrame:
    """List the rows where a copy of a dataset differs from its stored manifest."""
    audit = merkle.audit_rows(
        store.load(spark, dataset), merkle.load_manifest(spark, manifest)
    )
    return audit.filter("NOT verified OR copies != listed").drop("proof")


def write_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    tokens: str,
    by_words: bool = False,
) -> DataFrame:
    """Encode documents with a tokenizer JSON file, write the token ids and list the segments."""
    encoding = Encoding(files.read_bytes(spark, tokenizer).decode(), end_id, by_words)
    return token_files.write_token_files(store.load(spark, documents), encoding, tokens)


def read_tokens(spark: SparkSession, tokens: str) -> DataFrame:
    """Read stored token ids, one row per document."""
    return token_files.read_documents(token_files.find_segments(spark, tokens))


def read_token_spans(spark: SparkSession, tokens: str, spans: str) -> DataFrame:
    """Read only the stored token ids covered by a table of (start, length) spans."""
    segments = token_files.find_segments(spark, tokens)
    return token_files.read_spans(store.load(spark, spans), segments)


COMMANDS: dict[str, Callable] = {
    "filter-urls": filter_urls,
    "archive-pages": archive_pages,
    "read-archive": read_archive,
    "clean-lines": clean_lines,
    "learn-languages": learn_languages,
    "label-languages": label_languages,
    "learn-quality": learn_quality,
    "score-quality": score_quality,
    "find-duplicates": find_duplicates,
    "find-leaks": find_leaks,
    "redact-secrets": redact_secrets,
    "count-tokens": count_tokens,
    "mix-sources": mix_sources,
    "mine-negatives": mine_negatives,
    "build-manifest": build_manifest,
    "prove-rows": prove_rows,
    "audit-dataset": audit_dataset,
    "write-tokens": write_tokens,
    "read-tokens": read_tokens,
    "read-token-spans": read_token_spans,
}
