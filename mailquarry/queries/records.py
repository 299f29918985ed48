"""Queries that look up, profile, merge and export mail records."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.functions.fields import folder_name
from mailquarry.jobs import archive
from mailquarry.operators import json_profile, records, versions
from mailquarry.plans.checkpoints import new_temp_location
from mailquarry.queries.sql_fragments import FOLDER_NAME, JSON_MAIL, SPACE
from mailquarry.sources import store
from mailquarry.sources.tables import read_table, table_location
from mailquarry.sources.text_export import read_mail_text


def lookup_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested message by UUID, keeping unmatched requests."""
    requests_df = read_table(spark, data_dir, "message_requests")
    mail_df = read_table(spark, data_dir, "mail_records")
    return records.fetch_messages(
        requests_df, mail_df, "sender", "date_utc_epoch", "body"
    )


LOOKUP_BY_UUID_SQL = """
SELECT lookup_id, r.uuid, count(m.uuid) AS copies, sender, date_utc_epoch, body
FROM message_requests r LEFT JOIN mail_records m ON m.uuid = r.uuid GROUP BY ALL
"""


def mail_field_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's field map into one row per key-value pair."""
    return records.explode_field_entries(read_table(spark, data_dir, "mail_records"))


MAIL_FIELD_ENTRIES_SQL = """
SELECT uuid, entry.key AS field_name, entry.value AS field_value,
       length(entry.value)::INT AS value_length
FROM (SELECT uuid, unnest(map_entries(mail_fields)) AS entry FROM mail_records)
"""


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every nested field in the JSON mail, with a line count for each of its types."""
    return json_profile.discover_fields(read_table(spark, data_dir, "mail_json"))


JSON_SCHEMA_DISCOVERY_SQL = f"""
WITH RECURSIVE {JSON_MAIL},
members(line_id, path, value) AS (
    SELECT line_id, NULL::VARCHAR, json_text::JSON FROM json_mail WHERE ok
    UNION ALL
    SELECT line_id, concat_ws('.', path, name),
           json_extract(value, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM members))
SELECT path,
       if(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number',
          replace(lower(json_type(value)), 'varchar', 'string')) AS json_type,
       count(DISTINCT line_id) AS n_lines
FROM members WHERE path IS NOT NULL GROUP BY 1, 2
"""


def mail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive, upsert later deliveries and return the latest version of each message."""
    merged_df = archive.open_archive(
        spark, _build_merged_archive(spark, data_dir)
    ).latest()
    return merged_df.select(
        "uuid",
        versions.outcome(),
        "arrival_id",
        "sender",
        "date_utc_epoch",
        folder_name(),
        "body",
    )


MAIL_UPSERT_SQL = f"""
SELECT DISTINCT uuid, 'kept' AS outcome, NULL::BIGINT AS arrival_id, sender, date_utc_epoch,
       {FOLDER_NAME} AS folder_name, body
FROM mail_records ANTI JOIN mail_arrivals USING (uuid)
UNION ALL
SELECT uuid, if(uuid IN (SELECT uuid FROM mail_records), 'updated', 'inserted'), arrival_id,
       sender, date_utc_epoch, {FOLDER_NAME}, body
FROM mail_arrivals
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY arrived_at DESC, arrival_id DESC) = 1
"""


def message_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive and its deliveries, then return all versions of each requested message."""
    requests_location = table_location(data_dir, "message_requests")
    return archive.fetch_history(
        spark, _build_merged_archive(spark, data_dir), requests_location
    )


MESSAGE_HISTORY_SQL = f"""
WITH versions AS (
    SELECT *, count(*) OVER (PARTITION BY uuid) AS n,
           row_number() OVER (PARTITION BY uuid ORDER BY arrived_at NULLS FIRST, arrival_id) place
    FROM (SELECT DISTINCT * EXCLUDE (mail_fields), {FOLDER_NAME} AS folder_name
          FROM (FROM mail_records UNION ALL BY NAME FROM mail_arrivals)))
SELECT lookup_id, uuid, coalesce(place, 0) AS version, coalesce(place = n, false) AS is_latest,
       arrival_id, sender, date_utc_epoch, folder_name, body
FROM message_requests LEFT JOIN versions USING (uuid)
"""


def unify_mail_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records and JSON mail into one archive with IDs and timestamps; read it back."""
    export_locations = (
        table_location(data_dir, name) for name in ("mail_records", "mail_json")
    )
    unified_df = store.load(
        spark, archive.unify_mail(spark, *export_locations, new_temp_location(spark))
    )
    return unified_df.select("uuid", "source", "sender", "date_utc_epoch", "body")


def _json_string_sql(path: str) -> str:
    return (
        f"if(json_type(json_text, '{path}') = 'VARCHAR', json_text ->> '{path}', NULL)"
    )


UNIFY_MAIL_EXPORTS_SQL = f"""
WITH {JSON_MAIL},
objects AS MATERIALIZED (SELECT line_id, json_text FROM json_mail WHERE ok),
usable AS (
    SELECT line_id, {_json_string_sql("/headers/Message-ID")} AS uuid,
           {_json_string_sql("/headers/From")} AS sender, {_json_string_sql("/payload")} AS body,
           try_strptime(json_text ->> '/headers/Date', '%a, %d %b %Y %H:%M:%S %z') AS sent
    FROM objects WHERE uuid <> '')
SELECT DISTINCT uuid, 'records' AS source, sender, date_utc_epoch, body FROM mail_records
UNION ALL
SELECT uuid, 'json', sender, epoch_ms(sent), body FROM usable ANTI JOIN mail_records USING (uuid)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY line_id) = 1
"""


def correspondent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate JSON mail by sender and recipient: counts in both directions and time range."""
    return archive.find_correspondents(spark, table_location(data_dir, "mail_json"))


def _json_addresses_sql(path: str) -> str:
    return f"""list_transform(string_split(coalesce({_json_string_sql(path)}, ''), ','),
        lambda piece: regexp_replace(piece, '^{SPACE}+|{SPACE}+$', '', 'g'))"""


CORRESPONDENT_PAIRS_SQL = f"""
WITH {JSON_MAIL},
objects AS MATERIALIZED (SELECT json_text FROM json_mail WHERE ok),
envelopes AS (
    SELECT {_json_string_sql("/headers/From")} AS sender, {_json_addresses_sql("/headers/To")} AS direct,
           {_json_addresses_sql("/headers/Cc")} AS copied,
           epoch_ms(try_strptime(json_text ->> '/headers/Date', '%a, %d %b %Y %H:%M:%S %z')) AS sent
    FROM objects),
pairs AS (
    SELECT sender, recipient, count(*) AS messages,
           count(*) FILTER (NOT list_contains(direct, recipient)) AS cc_only,
           min(sent) AS first_sent, max(sent) AS last_sent
    FROM (SELECT *, unnest(list_distinct(direct || copied)) AS recipient FROM envelopes)
    WHERE sender <> '' AND recipient <> '' GROUP BY sender, recipient)
SELECT pairs.*, coalesce(back.messages, 0) AS messages_back
FROM pairs LEFT JOIN pairs back ON back.sender = pairs.recipient AND back.recipient = pairs.sender
"""


def export_mail_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as text files with one line per record, and read the lines back."""
    location = new_temp_location(spark)
    archive.export_text(spark, table_location(data_dir, "mail_records"), location)
    return read_mail_text(spark, location)


def _build_merged_archive(spark: SparkSession, data_dir: str) -> str:
    location = new_temp_location(spark)
    archive.store_archive(spark, table_location(data_dir, "mail_records"), location)
    archive.merge_arrivals(spark, table_location(data_dir, "mail_arrivals"), location)
    return location
