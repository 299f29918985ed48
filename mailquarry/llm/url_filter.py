"""Classify URLs against allowlists and blocklists of any size using only Spark expressions.

Each rule is compiled to a regex and indexed by one literal token that every match must contain,
choosing the token that occurs in the fewest URLs. An equi-join on a URL's tokens finds its
candidate rules, and only those regexes are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    translate,
    when,
)

from mailquarry.llm.rows import pack_row, unpack_row
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sieve import apply_bloom_filter, sparse_left_join

_OUTPUT_COLUMNS = ("host", "path", "rule", "rule_kind", "verdict")
_TOKEN = "[a-z0-9]+"
# Skip rule tokens next to a wildcard or an unanchored end, as they may be only part of a URL token.
_WHOLE_TOKEN = f"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])"
# Added to every URL's tokens. Rules with no whole token are indexed under it.
_CATCH_ALL_TOKEN = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile ``(host, path, verdict)`` rules, naming each by its concatenated host and path.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    path is treated as empty. Rules with a null host or verdict are dropped.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"\A(?:[^/?#]*\.)?"),
        _escape_regex(host),
        lit("(?![^/?#])"),
        _escape_regex(path),
    )
    token_source = concat(lit("."), host, lit("/"), path)
    return _build_compiled_rules(sites, "site", concat(host, path), regex, token_source)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile ``(pattern, verdict)`` rules that can match anywhere after a URL's ``://``.

    ``*`` matches any text, and ``^`` matches the start, the end or one character other than A-Z,
    a-z and 0-9. Matching is ASCII case-insensitive. Rules with a null pattern or verdict are
    dropped.
    """
    separator = lit(r"(?:\A|[^a-z0-9]|\z)")
    escaped_pattern = replace(_escape_regex(col("pattern")), lit(r"\^"), separator)
    # Atomic groups commit each part to its first occurrence, so wildcards never backtrack.
    regex = concat(
        lit(r"(?is)\A(?>.*?"),
        replace(escaped_pattern, lit(r"\*"), lit(")(?>.*?")),
        lit(")"),
    )
    return _build_compiled_rules(
        patterns, "pattern", col("pattern"), regex, col("pattern")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, its ``rule_kind`` and the ``verdict``.

    ``rules`` is any union of ``compile_site_rules`` and ``compile_pattern_rules`` outputs. Matches
    are ranked by site rules over patterns, then longest rule, then ``block`` over ``allow``, then
    last in code-point order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased.
    The path extends from there to the next ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. Each input row produces one output row, including duplicates, and duplicate rules do
    not affect the result.
    """
    host = _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))
    address = concat_ws("", host, regexp_extract(url, "(?s)://[^/?#]*(.*)", 1))
    packed_df = pages.select(pack_row(pages, _OUTPUT_COLUMNS), address.alias("address"))
    address_counts = materialize(
        packed_df.groupBy("address").agg(count("*").alias("pages"))
    )
    best_rules = materialize(_select_best_rules(address_counts, materialize(rules)))
    return unpack_row(
        sparse_left_join(packed_df, best_rules, "address", census=address_counts),
        regexp_extract("address", "^[^/?#]*", 0).alias("host"),
        regexp_extract("address", "^[^/?#]*([^?#]*)", 1).alias("path"),
        "rule",
        "rule_kind",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent ``token``, given ``(token, urls)`` counts.

    Rules with a token that occurs in no URL cannot match and are dropped.
    """
    rule_cols = ["rule", "rule_kind", "verdict", "regex"]
    rule_tokens = rules.select(*rule_cols, explode("tokens").alias("token"))
    frequency_key = struct(coalesce("urls", lit(0)).alias("urls"), "token")
    rarest_tokens = (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(*rule_cols)
        .agg(F.min(frequency_key).alias("by"))
    )
    return rarest_tokens.select(*rule_cols, "by.*").filter("urls > 0")


def _select_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    token_array = regexp_extract_all(_ascii_lower(col("address")), lit(_TOKEN), 0)
    exploded_token = explode(array_union(token_array, array(lit(_CATCH_ALL_TOKEN))))
    address_tokens = addresses.select("address", exploded_token.alias("token"))
    # Use a Bloom filter to drop tokens that appear in no rule, such as "www", before any shuffle.
    filtered_tokens = apply_bloom_filter(
        address_tokens, rules.select(explode("tokens").alias("token"))
    )
    token_counts = materialize(
        filtered_tokens.groupBy("token").agg(count("*").alias("urls"))
    )
    rule_index = materialize(index_rules(rules, token_counts))
    probe_tokens = apply_bloom_filter(filtered_tokens, rule_index.select("token"))
    candidates = lookup_join(probe_tokens, rule_index, ["token"], census=token_counts)
    precedence = struct(col("rule_kind") == "site", length("rule"), "verdict", "rule")
    best_rule = max_by(struct("rule", "rule_kind", "verdict"), precedence)
    return (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(best_rule.alias("winner"))
        .select("address", "winner.*")
    )


def _build_compiled_rules(
    rules: DataFrame,
    rule_kind: str,
    rule_name: Column,
    regex: Column,
    token_source: Column,
) -> DataFrame:
    tokens = regexp_extract_all(_ascii_lower(token_source), lit(_WHOLE_TOKEN), 0)
    return rules.select(
        rule_name.alias("rule"),
        lit(rule_kind).alias("rule_kind"),
        "verdict",
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_CATCH_ALL_TOKEN)))
        .alias("tokens"),
    ).dropna()


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
