"""Topic-to-topic enrichment that forwards card transactions with scaled amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    split_part,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txflow.functions.numbers import (
    finite_or_null,
    casts_to_shortest_string,
    shortest_digits,
    sum_or_zero,
)
from txflow.records import is_accepted
from txflow.records.cards import QUARANTINE_SCHEMA, TEXT_FIELDS, parse_messages
from txflow.sources.topics import Topic
from txflow.storage.tables import AppendTable
from txflow.storage.workspace import cached
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query

DEFAULT_APPLICATION_ID = "card-enrich"
RAISE_FACTOR = 1.1

# Spark sets this thread-local property to the query id, which is stable for a given checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def enrich(transactions: DataFrame, factor: float = RAISE_FACTOR) -> DataFrame:
    """Parsed transactions as messages ``Transaction(<fields>)``, the amount times `factor`.

    The rare extreme amounts are printed in a branch of their own, which keeps all other rows in
    generated code. The input is thus read twice, so pass cached rows.
    """

    def format_messages(df: DataFrame, amount: Column) -> DataFrame:
        fields = [
            amount if name == "amount_text" else col(name) for name in TEXT_FIELDS
        ]
        record = concat(lit("Transaction("), concat_ws(",", *fields), lit(")"))
        return df.select("message_id", "msg_key", record.alias("msg_value"))

    scaled = col("amount") * factor
    fast_path_df = format_messages(
        transactions.filter(casts_to_shortest_string(scaled)), scaled.cast("string")
    )
    return fast_path_df.union(
        format_messages(
            transactions.filter(~casts_to_shortest_string(scaled)),
            shortest_digits(scaled),
        )
    )


def start(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    state_folder: str,
    application_id: str = DEFAULT_APPLICATION_ID,
    schedule: TriggerConfig = CONTINUOUSLY,
) -> StreamingQuery:
    """Publish enriched `source` messages to `sink`, preserving keys; quarantine invalid ones.

    The checkpoint and quarantine table live in ``<state_folder>/<application_id>``, so the same
    id resumes and a new id reads the source from the beginning. Each batch reports its
    ``forwarded`` and ``quarantined`` counts in the observed metrics named ``messages``.
    """
    quarantine = _quarantine_table(spark, state_folder, application_id)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        with cached(batch):
            sink.publish(
                enrich(batch.filter(is_accepted())), f"{query_id}-{batch_id:010d}"
            )
            quarantine.write(batch.filter(~is_accepted()), batch_id)

    parsed = parse_messages(source.stream(spark)).drop("amount_text", "arrived_at")
    messages = parsed.withColumn(
        "msg_value", when(~is_accepted(), col("msg_value"))
    ).observe(
        "messages",
        count_if(is_accepted()).alias("forwarded"),
        count("reason").alias("quarantined"),
    )
    return start_query(
        messages, publish_batch, f"{state_folder}/{application_id}", schedule
    )


def read_quarantine(
    spark: SparkSession, state_folder: str, application_id: str = DEFAULT_APPLICATION_ID
) -> DataFrame:
    """Return the raw messages that failed to parse, each with its rejection reason."""
    return _quarantine_table(spark, state_folder, application_id).read()


def reconcile(
    received: DataFrame, forwarded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count the received, forwarded and quarantined messages per arrival date.

    If nothing was lost or duplicated, received = forwarded + quarantined. Outputs are joined to
    their arrival date on `message_id`; unmatched outputs are reported under a null date.
    """
    arrival_dates = received.select(
        "message_id", to_date("arrived_at").alias("arrival_date")
    )
    scaled = split_part(col("msg_value"), lit(","), lit(3)).try_cast("double")
    tagged_forwarded = forwarded.select(
        "message_id", _mark("forwarded"), scaled.alias("amount")
    )
    tagged_quarantined = quarantined.select("message_id", _mark("quarantined"))
    outputs = tagged_forwarded.unionByName(tagged_quarantined, allowMissingColumns=True)
    statuses = ["received", "forwarded", "quarantined"]
    return (
        outputs.join(arrival_dates, "message_id", "left")
        .unionByName(
            arrival_dates.select("*", _mark("received")), allowMissingColumns=True
        )
        .groupBy("arrival_date")
        .agg(
            *[count_if(col("place") == status).alias(status) for status in statuses],
            sum_or_zero(finite_or_null("amount")).alias("forwarded_amount"),
        )
    )


def _mark(place: str) -> Column:
    return lit(place).alias("place")


def _quarantine_table(
    spark: SparkSession, state_folder: str, application_id: str
) -> AppendTable:
    return AppendTable(
        spark, f"{state_folder}/{application_id}/quarantine", QUARANTINE_SCHEMA
    )
