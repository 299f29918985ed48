"""Mail as JSON lines: ``{"headers": {"From": ...}, "payload": ...}``, one message per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    col,
    concat,
    element_at,
    expr,
    from_json,
    get,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
    xxhash64,
)

from mailquarry.functions.calendar import parse_header_millis
from mailquarry.functions.text import has_content
from mailquarry.plans.evaluation import with_computed_column
from mailquarry.plans.ordering import number_rows

# Accept only standard JSON, and lift the limits on string length, number length and nesting depth.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

_MESSAGE_SCHEMA = "headers: STRUCT<From: STRING>, payload: STRING"
_ALL_HEADERS_SCHEMA = "headers: MAP<STRING, STRING>, payload: STRING"
_ENVELOPE_SCHEMA = "headers: STRUCT<From: STRING, To: STRING, Cc: STRING, Date: STRING>"
_RECORD_SCHEMA = (
    "headers: STRUCT<`Message-ID`: STRING, From: STRING, Date: STRING>, payload: STRING"
)
# Any JSON string. Group 1 is a key without its closing quote; group 2 is a value's opening quote.
_STRING_PATTERN = r'''("(?:[^"\\]++|\\.)*+)"(?=\s*+:)|(")(?:[^"\\]++|\\.)*+"'''
# The start of a JSON number, array, object or boolean.
_NON_STRING_PATTERN = r"^(?:[-0-9\[{]|true|false)"
# The parser's limit on key length is not configurable.
_MAX_NAME_LENGTH = 50_000
# Groups 1 and 2 are the quotes of a valid key that may be too long; group 3 is any other string.
_LONG_NAME_PATTERN = (
    r"""(")(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}){25000,}+(")(?=\s*+:)"""
    r"""|("(?:[^"\\]++|\\.)*+"?)"""
)


def read_json_files(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped JSON-lines files as ``json_text``.

    Gzip files are not splittable, so the lines are rebalanced before further processing.
    """
    lines = spark.read.text(location, lineSep="\n")
    return lines.selectExpr("value AS json_text").hint("rebalance")


def read_numbered_json_files(spark: SparkSession, location: str) -> DataFrame:
    """Like ``read_json_files``, but add a 1-based ``line_id`` ordered by file path and position."""
    lines = spark.read.text(location, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS read_as",
        "value AS json_text",
    )
    return number_rows(lines, lines.columns[:-1], "line_id").select(
        "line_id", "json_text"
    )


def parse_json_mail(lines: DataFrame) -> DataFrame:
    """Add ``ok``, ``sender`` and ``body`` to every non-blank line of ``json_text``.

    ``ok`` is true if the line is exactly one valid JSON object; otherwise the other two are null.
    """
    return _with_parsed_message(lines, _MESSAGE_SCHEMA).select(
        *lines.columns,
        col("message").isNotNull().alias("ok"),
        col("message.headers.From").alias("sender"),
        col("message.payload").alias("body"),
    )


def parse_json_headers(lines: DataFrame) -> DataFrame:
    """Like ``parse_json_mail``, but add a map of all ``headers`` (null if not a JSON object).

    Header names keep their case, and all non-null values are read as strings. For duplicate names,
    the last value is kept. A name of 25,000 characters or more may be read as empty.
    """
    headers = col("message.headers")
    names = col("names")

    def get_last_value(name: Column) -> Column:
        reverse_index = array_position(reverse(map_keys(headers)), name).cast("int")
        return element_at(map_values(headers), -reverse_index)

    deduped = map_from_arrays(names, transform(names, get_last_value))
    parsed = (
        _with_parsed_message(lines, _ALL_HEADERS_SCHEMA)
        .withColumn("names", array_distinct(map_keys(headers)))
        .withColumn(
            "headers", when(size(names) < size(headers), deduped).otherwise(headers)
        )
    )
    return parsed.select(
        *lines.columns,
        col("message").isNotNull().alias("ok"),
        col("headers")["From"].alias("sender"),
        col("message.payload").alias("body"),
        "headers",
    )


def parse_json_records(lines: DataFrame) -> DataFrame:
    """Add ``uuid``, ``sender``, ``date_utc_epoch`` and ``body`` to every non-blank line.

    They come from the Message-ID, From and Date headers and the payload, and are null if the source
    field is not a string or the line is not a single JSON object. An empty id also becomes null.
    """
    paths = {
        "uuid": "headers.`Message-ID`",
        "sender": "headers.From",
        "body": "payload",
    }
    return _with_string_fields(lines, _RECORD_SCHEMA, paths).select(
        *lines.columns,
        expr("nullif(uuid, '') AS uuid"),
        "sender",
        "date_utc_epoch",
        "body",
    )


def parse_json_envelopes(lines: DataFrame) -> DataFrame:
    """Like ``parse_json_records``, but add ``sender``, ``to``, ``cc`` and ``date_utc_epoch``."""
    paths = {"sender": "headers.From", "to": "headers.To", "cc": "headers.Cc"}
    return _with_string_fields(lines, _ENVELOPE_SCHEMA, paths)


def _with_string_fields(
    lines: DataFrame, schema: str, paths: dict[str, str]
) -> DataFrame:
    """Add the sent time and a column for each of ``paths``, null unless the value is a JSON string.

    Spark coerces any JSON value to a string. Lines with a value of ambiguous type are therefore
    parsed again with all string values blanked, so that only actual strings come back empty.
    """
    values = {name: col(f"message.{path}") for name, path in paths.items()}
    is_ambiguous = array_contains(
        array(*(v.rlike(_NON_STRING_PATTERN) for v in values.values())), True
    )
    blanked_json = when(
        is_ambiguous, regexp_replace(_sanitize_json_text(), _STRING_PATTERN, '$1$2"')
    )
    blanked_message = from_json(blanked_json, f"STRUCT<{schema}>", STRICT_JSON_OPTIONS)
    string_columns = (
        when(isnull("shape") | (col(f"shape.{path}") == ""), values[name]).alias(name)
        for name, path in paths.items()
    )
    sent_millis = parse_header_millis(col("message.headers.Date")).alias(
        "date_utc_epoch"
    )
    parsed = with_computed_column(
        _with_parsed_message(lines, schema), "shape", blanked_message
    )
    return parsed.select(*lines.columns, *string_columns, sent_millis)


def _sanitize_json_text() -> Column:
    """Blank out very long keys in lines large enough to exceed the parser's key length limit."""
    is_long = octet_length("json_text") > _MAX_NAME_LENGTH
    sanitized = regexp_replace("json_text", _LONG_NAME_PATTERN, "$1$2$3")
    return when(is_long, sanitized).otherwise(col("json_text"))


def _with_parsed_message(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each non-blank line into a ``message`` struct, which is null for malformed lines.

    Spark's parser ignores content after the first value, so each line is wrapped in an array that
    ends with a sentinel, the line's hash. The sentinel is the second element only for a valid line.
    """
    sentinel = xxhash64("json_text")
    wrapped = concat(
        lit('{"items":['), _sanitize_json_text(), lit(',{"seal":'), sentinel, lit("}]}")
    )
    items = from_json(
        wrapped, f"items ARRAY<STRUCT<{schema}, seal: BIGINT>>", STRICT_JSON_OPTIONS
    )
    parsed = with_computed_column(
        lines.filter(has_content("json_text")), "items", items["items"]
    )
    return parsed.withColumn(
        "message", when(get("items", 1)["seal"] == sentinel, get("items", 0))
    )
