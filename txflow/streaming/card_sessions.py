"""Per-account spending sessions that late messages can still extend or merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txflow.functions.numbers import is_finite
from txflow.records.cards import parse_timestamped_transactions
from txflow.sources.topics import Topic
from txflow.storage.keyed import DELETED, KeyedTable
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query
from txflow.streaming.sessions import compute_session_updates
from txflow.streaming.sinks import make_table_sink

SESSION_SCHEMA = (
    "account_number string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "messages bigint, total_amount double"
)

_ACCOUNT_COLUMN = "account_number"


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Maintain ``<output>/sessions``; a session ends after more than `gap_minutes` of inactivity.

    Each batch is merged into the state shards for its accounts, and only changed sessions are
    written. No table reads are needed.
    """
    events = (
        parse_timestamped_transactions(source.stream(spark))
        .filter(is_finite("amount") & (col(_ACCOUNT_COLUMN) != ""))
        .select(_ACCOUNT_COLUMN, "event_time", "amount")
    )
    updates = compute_session_updates(
        events, _ACCOUNT_COLUMN, "event_time", "amount", gap_minutes
    )
    renames = {"events": "messages", "total": "total_amount", "absorbed": DELETED}
    write_batch = make_table_sink(_sessions_table(spark, output))
    return start_query(
        updates.withColumnsRenamed(renames), write_batch, output, schedule, "update"
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return all sessions so far, including open ones."""
    return _sessions_table(spark, output).read()


def _sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/sessions", SESSION_SCHEMA, ["session_start", _ACCOUNT_COLUMN]
    )
