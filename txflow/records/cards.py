"""Card transactions: one comma-separated record of six fields per message."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, get, size, when

from txflow.functions.fields import split_fields, to_iso_time, to_number, trimmed
from txflow.operators.projection import with_columns_evaluated_once
from txflow.operators.ranking import first_per_group
from txflow.records import is_accepted

# The six fields in message order, parsed as trimmed strings.
TEXT_FIELDS = [
    "txn_number",
    "card_type",
    "amount_text",
    "account_number",
    "expiry",
    "transaction_time",
]
QUARANTINE_SCHEMA = "message_id bigint, msg_key string, msg_value string, reason string"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse `msg_value`, adding its string fields, a numeric `amount` and a rejection `reason`.

    Only the field count and the amount are validated; timestamps remain strings.
    """
    df = with_columns_evaluated_once(messages, _fields=split_fields(col("msg_value")))
    df = with_columns_evaluated_once(df, amount=to_number(get("_fields", 2)))
    reason = (
        when(col("msg_value").isNull(), "null_value")
        .when(size("_fields") != len(TEXT_FIELDS), "field_count")
        .when(col("amount").isNull(), "bad_amount")
    )
    fields = {
        name: trimmed(get("_fields", index)) for index, name in enumerate(TEXT_FIELDS)
    }
    return df.withColumns({**fields, "reason": reason}).drop("_fields")


def parse_transactions(messages: DataFrame) -> DataFrame:
    """Parse messages and return only the valid transactions."""
    return parse_messages(messages).filter(is_accepted()).drop("reason")


def parse_timestamped_transactions(messages: DataFrame) -> DataFrame:
    """Return valid transactions with a parseable `transaction_time`, added as `event_time`."""
    df = with_columns_evaluated_once(
        parse_transactions(messages), event_time=to_iso_time(col("transaction_time"))
    )
    return df.filter(col("event_time").isNotNull())


def latest_per_transaction(df: DataFrame) -> DataFrame:
    """Return the latest message per transaction by arrival time, breaking ties by highest ID."""
    return first_per_group(df, ["txn_number"], [desc("arrived_at"), desc("message_id")])


def filter_newer_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `incoming` messages that have no match in `existing` or are newer than it.

    Both DataFrames must have at most one row per `txn_number`, the join key. The other columns of
    the existing message are added with the prefix ``replaced_``.
    """
    renames = {
        name: f"replaced_{name}" for name in existing.columns if name != "txn_number"
    }
    return incoming.join(
        existing.withColumnsRenamed(renames), "txn_number", "left"
    ).filter(
        "replaced_message_id IS NULL "
        "OR (arrived_at, message_id) > (replaced_arrived_at, replaced_message_id)"
    )
