"""Rule-based cleaning using only native Spark expressions: boilerplate lines and repetition.

A line shared by many documents from the same host is treated as boilerplate (a menu, footer or
notice). These lines are removed, and a document with too little remaining text is rejected.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    first,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mailquarry.llm.rows import pack_row, unpack_row, sanitize_text
from mailquarry.plans.checkpoints import materialize, materialize_with_cleanup
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sieve import sparse_left_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_REMOVAL_COLUMNS = ("removed_lines", "removed_words", "depleted")


class BoilerplateThresholds(NamedTuple):
    """Thresholds for classifying a line as boilerplate and a document as depleted.

    A line may appear in up to ``max_documents`` documents per host, regardless of host size. Lines
    of at most ``short_words`` words recur by chance, so they are only counted paired with the
    previous or next line (as in a menu), and are removed if either pair exceeds the threshold.

    A document with any line removed is depleted unless it retains at least ``min_words`` words and
    ``min_share`` of its original words.
    """

    max_documents: int = 5
    min_words: int = 10
    min_share: float = 0.25
    short_words: int = 2


def remove_boilerplate(
    docs: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add ``clean_text``, the ``removed_lines`` and ``removed_words`` counts, and ``depleted``.

    Texts are split on line feeds. Lines are compared by a 64-bit hash after lowercasing, replacing
    each number with 0 and normalizing whitespace. Blank lines are always kept and are skipped when
    pairing adjacent lines, so null and empty texts are unchanged and not depleted. Empty input
    yields empty output.

    Rows with the same key, host and text count as one document, and each receives its result. Null
    is a valid key and host. Among a host's duplicates of a text, the one with the smallest key
    keeps the lines that exceed the threshold only because of duplicates, so one copy of a repeated
    article is preserved.

    Counting shuffles only hashes. Only texts that have a line removed may be shuffled.
    """
    keyed_df = _with_content_key(
        docs, ("clean_text", *_REMOVAL_COLUMNS), key, text, host
    )
    removals_df = materialize_with_cleanup(
        lambda: _compute_removals(keyed_df, thresholds)
    )
    joined_df = sparse_left_join(
        keyed_df, removals_df, "content", _select_row_counts(removals_df)
    )
    removed_indices = _row_removal()["gone"]
    cleaned = when(
        array_size(removed_indices) > 0, _remove_lines(col("text"), removed_indices)
    )
    return unpack_row(
        joined_df,
        cleaned.otherwise(col("text")).alias("clean_text"),
        *_removal_columns(),
    )


def measure_boilerplate(
    docs: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Like ``remove_boilerplate``, without ``clean_text``. Text is shuffled only if selected."""
    keyed_df = _with_content_key(docs, _REMOVAL_COLUMNS, key, text, host)
    removals_df = materialize_with_cleanup(
        lambda: _compute_removals(keyed_df, thresholds)
    )
    joined_df = lookup_join(
        keyed_df,
        removals_df,
        ["content"],
        "left",
        census=_select_row_counts(removals_df),
    )
    return unpack_row(joined_df, *_removal_columns())


def add_text_statistics(
    docs: DataFrame, *, text: str = "text", window: int = 8
) -> DataFrame:
    """Add per-document text statistics. All are 0 for a null or empty text.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by an n-gram of ``window``
    words that occurs more than once in the text.
    """
    packed_df = docs.select(
        pack_row(docs, _STATISTIC_COLUMNS), sanitize_text(text).alias("text")
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    packed_df = packed_df.withColumns(
        {"words": _extract_words(col("text")), "lines": lines}
    )
    counts = (
        size("words"),
        F.length(concat_ws("", "words")),
        regexp_count("text", lit(_SYMBOL_PATTERN)),
        size("lines") - size(array_distinct("lines")),
        _count_repeated_words(col("words"), window),
    )
    return unpack_row(
        packed_df,
        *(n.cast("long").alias(name) for n, name in zip(counts, _STATISTIC_COLUMNS)),
    )


def _with_content_key(
    docs: DataFrame, output_columns: tuple, key: str, text: str, host: str
) -> DataFrame:
    """Pack each row and add a ``content`` join key shared by rows with the same host and text."""
    checksums = struct(xxhash64(host, lit(0), text).alias("a"), F.hash(text).alias("b"))
    return docs.select(
        pack_row(docs, output_columns),
        col(key).alias("id"),
        checksums.alias("content"),
        xxhash64(host).alias("host"),
        col(text).alias("text"),
    )


def _row_removal() -> Column:
    """Select the ``_compute_removals`` summary that applies to a row, or null if there is none."""
    return expr("if(id <=> first, from_first, from_copies)")


def _removal_columns() -> list[Column]:
    removal = _row_removal()
    values = (
        array_size(removal["gone"]).cast("long"),
        removal["words"],
        removal["depleted"],
    )
    return [
        coalesce(value, lit(default)).alias(name)
        for name, value, default in zip(_REMOVAL_COLUMNS, values, (0, 0, False))
    ]


def _select_row_counts(removals_df: DataFrame) -> DataFrame:
    return removals_df.select("content", "rows")


def _hash_lines(text: Column) -> Column:
    """Return ``(number, line, words)`` for each non-blank line: its index, hash and word count."""

    def to_line_struct(words: Column, line_index: Column) -> Column:
        line_hash = xxhash64(concat_ws(" ", words))
        return struct(
            line_index.alias("number"),
            line_hash.alias("line"),
            size(words).alias("words"),
        )

    normalized_lines = split(regexp_replace(lower(text), "[0-9]+", "0"), "\n")
    line_structs = transform(
        transform(normalized_lines, _extract_words), to_line_struct
    )
    return F.filter(line_structs, lambda line: line["words"] > 0)


def _compute_removals(
    keyed_df: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    """Compute the ``from_first`` and ``from_copies`` summaries per ``content`` with boilerplate."""
    distinct_texts_df = materialize(
        keyed_df.withColumn("lines", _hash_lines(col("text")))
        .groupBy("content", "host")
        .agg(
            count("*").alias("rows"),
            count_distinct(xxhash64("id")).alias("copies"),
            F.min("id").alias("first"),
            first("lines").alias("lines"),
        )
    )
    distinct_texts_df = distinct_texts_df.withColumns(
        {
            "n_words": _array_sum("lines.words"),
            "lines": _with_line_keys(col("lines"), thresholds.short_words),
        }
    )
    exploded_key = explode(array_distinct(flatten("lines.keys")))
    frequent_keys_df = materialize(
        distinct_texts_df.select("host", "copies", exploded_key.alias("key"))
        .groupBy("host", "key")
        .agg(count("*").alias("texts"), F.sum("copies").alias("documents"))
        .filter(col("documents") > thresholds.max_documents)
        .drop("documents")
    )
    group_columns = ["content", "rows", "first", "n_words"]
    lines_df = distinct_texts_df.select(
        *group_columns, "host", inline_outer("lines")
    ).withColumn("key", explode("keys"))
    line = struct("number", "words")
    is_shared = col("texts") > thresholds.max_documents
    return (
        lookup_join(
            lines_df.drop("keys"),
            frequent_keys_df,
            ["host", "key"],
            census=frequent_keys_df,
        )
        .groupBy(*group_columns)
        .agg(
            _summarize_removal(collect_set(when(is_shared, line)), thresholds).alias(
                "from_first"
            ),
            _summarize_removal(collect_set(line), thresholds).alias("from_copies"),
        )
    )


def _summarize_removal(lines: Column, thresholds: BoilerplateThresholds) -> Column:
    """Return the removed line indices (``gone``), their word count and the ``depleted`` flag."""
    removed_words = _array_sum(lines["words"])
    remaining_words = col("n_words") - removed_words
    is_too_short = (remaining_words < thresholds.min_words) | (
        remaining_words < thresholds.min_share * col("n_words")
    )
    is_depleted = (removed_words > 0) & is_too_short
    return struct(
        lines["number"].alias("gone"),
        removed_words.alias("words"),
        is_depleted.alias("depleted"),
    )


def _with_line_keys(lines: Column, short_words: int) -> Column:
    """Add each line's grouping ``keys``: its own hash, or adjacent-pair hashes for a short line."""

    def hash_pair(index: Column) -> Column:
        hashes = get(lines, index)["line"], get(lines, index + 1)["line"]
        return when((index >= 0) & (index + 1 < size(lines)), xxhash64(*hashes))

    def add_keys(line: Column, index: Column) -> Column:
        pair_hashes = F.filter(
            array(hash_pair(index - 1), hash_pair(index)), lambda key: key.isNotNull()
        )
        keys = when(line["words"] > short_words, array(line["line"])).otherwise(
            pair_hashes
        )
        return line.withField("keys", keys)

    return transform(lines, add_keys)


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return concat_ws(
            "\n", transform(remaining_indices, lambda index: get(lines, index))
        )

    return _bind_once(split(text, "\n"), join_remaining_lines)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams, sorting so that duplicates are adjacent."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous, following = (
                get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == previous) | (ngram["words"] == following)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(ngram_size)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def build_ngram(start: Column) -> Column:
        # Avoid ``slice``: inside a lambda it would copy the whole array for every n-gram.
        ngram_text = concat_ws(
            " ", *(get(words, start + offset) for offset in range(ngram_size))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    ngrams = sort_array(
        transform(sequence(lit(0), size(words) - ngram_size), build_ngram)
    )
    exact_count = _bind_once(
        _bind_once(ngrams, find_repeated_starts), count_covered_words
    )
    return when(
        (size(words) > ngram_size) & _has_repeated_ngram_hash(words, ngram_size),
        exact_count,
    ).otherwise(0)


def _has_repeated_ngram_hash(words: Column, ngram_size: int) -> Column:
    """Check for duplicate n-gram hashes. Most texts have none and can skip the sort.

    Each pass combines two adjacent hashes to double the n-gram length, up to ``ngram_size``.
    """

    def combine_hashes(length: int, hashes: Column) -> Column:
        shifted_hashes = F.slice(hashes, length + 1, size(hashes))
        return zip_with(
            hashes, shifted_hashes, lambda left, right: xxhash64(left, right)
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for power in range(ngram_size.bit_length() - 1):
        hashes = _bind_once(hashes, partial(combine_hashes, 2**power))
    return size(array_distinct(hashes)) < size(words)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda reuses it."""
    return transform(array(value), func)[0]
