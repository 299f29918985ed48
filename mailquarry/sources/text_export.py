"""Mail as plain text files with one line per message.

Each line is a JSON object, which escapes newlines and distinguishes null from the empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json

from mailquarry.sources import store
from mailquarry.sources.json_lines import STRICT_JSON_OPTIONS

_FIELDS = {
    "uuid": "STRING",
    "sender": "STRING",
    "date_utc_epoch": "BIGINT",
    "body": "STRING",
}


def write_mail_text(mail: DataFrame, location: str) -> str:
    """Replace the export at ``location`` and return the directory that holds its text files."""
    line = to_json(struct(*_FIELDS), {"ignoreNullFields": "false"})
    return store.publish(mail.select(line), location, file_format="text")


def read_mail_text(spark: SparkSession, location: str) -> DataFrame:
    """Read an export, returning the four exported fields and the raw ``line``."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
    lines = spark.read.text(store.resolve(spark, location)).toDF("line")
    return lines.withColumn(
        "fields", from_json("line", schema, STRICT_JSON_OPTIONS)
    ).select("fields.*", "line")
