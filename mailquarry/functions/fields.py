"""Column accessors for mail record fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Keys in the ``mail_fields`` map that identify a message's mailbox and folder.
USER_KEY = "UserName"
FOLDER_KEY = "FolderName"


def user_name() -> Column:
    """Return the message's mailbox user name, or null if missing."""
    return col("mail_fields")[USER_KEY].alias("user_name")


def folder_name() -> Column:
    """Return the message's folder name, or null if missing."""
    return col("mail_fields")[FOLDER_KEY].alias("folder_name")


def sent_at() -> Column:
    """Return the send time in epoch milliseconds."""
    return col("date_utc_epoch")


def chronological_order() -> list[Column]:
    """Return sort keys for ascending send time, with nulls last and ties broken by ``uuid``."""
    return [sent_at().asc_nulls_last(), col("uuid").asc()]
