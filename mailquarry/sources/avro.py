"""Read and write mail in Avro format."""

import json

from pyspark.sql import DataFrame, SparkSession

from mailquarry.sources.tables import require_fields

# The class name works on every Spark 4.1 installation; the short name needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Mail record fields as (Avro field name, Avro type, mail table column name).
_FIELDS = (
    ("uuid", "string", "uuid"),
    ("from", "string", "sender"),
    ("dateUtcEpoch", "long", "date_utc_epoch"),
    ("mailFields", {"type": "map", "values": ["null", "string"]}, "mail_fields"),
    ("attachmentCount", "int", "attachment_count"),
    ("body", "string", "body"),
)

# Fields have no defaults, so Avro rejects any file with a missing field.
_RECORD_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Mail",
        "fields": [
            {"name": name, "type": ["null", avro_type]}
            for name, avro_type, _ in _FIELDS
        ],
    }
)
_AVRO_NAMES = [name for name, _, _ in _FIELDS]
_COLUMNS = [column for _, _, column in _FIELDS]


def read_avro_mail(spark: SparkSession, location: str) -> DataFrame:
    """Read Avro mail files into a DataFrame with the mail table schema.

    One file's header is validated eagerly to fail fast with a clear error. The remaining
    files are validated against the fixed schema when a task opens them.
    """
    require_fields(spark.read.format(AVRO_FORMAT).load(location), _AVRO_NAMES, location)
    avro_df = (
        spark.read.format(AVRO_FORMAT)
        .option("avroSchema", _RECORD_SCHEMA)
        .load(location)
    )
    return avro_df.toDF(*_COLUMNS)


def write_avro_mail(mail_df: DataFrame, location: str) -> None:
    """Write the mail table as Avro files in a new directory."""
    avro_df = mail_df.select(*_COLUMNS).toDF(*_AVRO_NAMES)
    avro_df.write.format(AVRO_FORMAT).option("avroSchema", _RECORD_SCHEMA).save(
        location
    )
