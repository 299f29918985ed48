"""Text metrics exposed as Spark SQL functions."""

from pyspark.sql import SparkSession

from mailquarry.functions.text import LETTERS_PATTERN, WHITESPACE_PATTERN


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``letter_ratio(text)`` in the session, for use in SQL and via ``call_function``.

    The planner inlines SQL UDFs, so evaluation stays in the JVM.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION letter_ratio(text STRING) RETURNS DOUBLE
        COMMENT 'Letters as a share of the characters other than white space'
        RETURN try_divide(
            length(text) - length(regexp_replace(text, r'{LETTERS_PATTERN}', '')),
            length(regexp_replace(text, r'{WHITESPACE_PATTERN}', '')))
    """)
