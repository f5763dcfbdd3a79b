"""Streaming sessionization: group each key's events into sessions separated by an inactivity gap.

Spark's ``session_window`` either drops late events or emits all sessions in every batch, and sorts
all events for a key in one task. Here each task first pre-aggregates its events into spans, one per
key and time bucket. The spans are merged into the key's sessions in Spark's state store, so state
size and work per key scale with the time range covered rather than the event count.

Passing a state row to pandas takes milliseconds, far longer than merging a key's sessions. Keys are
therefore hashed into shards, each stored as one state row and merged in one vectorised step.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txflow.functions.clock import (
    utc_instant_to_ntz,
    ntz_to_utc_instant,
    time_bucket_start,
)
from txflow.streaming.combining import map_side_combine

# More shards mean more UDF calls per large batch; fewer mean more state rewritten per small batch.
# State is keyed by shard, so a query cannot resume from its checkpoint with a different count.
_SHARDS = 16_384

_SPAN_FIELDS = {"start": "<i8", "end": "<i8", "events": "<i8", "total": "<f8"}
# `owner` is the key's index in its shard's key list.
_SESSION_DTYPE = np.dtype([("owner", "<i4"), *_SPAN_FIELDS.items()])


def compute_session_updates(
    events: DataFrame, key: str, time_col: str, value: str, gap_minutes: int
) -> DataFrame:
    """Emit the sessions changed by each micro-batch, with no lateness limit. Needs update mode.

    Each row has the string `key`, `session_start`, `session_end`, the number of `events` and the
    `total` of their values. A session that was superseded by an earlier start or merged into an
    adjacent session is emitted with `absorbed` set to true.
    """
    gap_micros = gap_minutes * 60_000_000

    def update_shard_state(
        shard: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ):
        keys, session_bytes = state.get if state.exists else ([], b"")
        key_to_index = {name: index for index, name in enumerate(keys)}
        new_spans = []
        for pdf in pdfs:
            key_indices = [
                key_to_index.setdefault(name, len(key_to_index))
                for name in pdf[key].tolist()
            ]
            new_spans.append(
                np.rec.fromarrays(
                    [key_indices, *(pdf[name] for name in _SPAN_FIELDS)], _SESSION_DTYPE
                )
            )
        sessions, changed, absorbed = _merge_sessions(
            np.frombuffer(session_bytes, _SESSION_DTYPE), new_spans, gap_micros
        )
        keys = list(key_to_index)
        state.update((keys, sessions.tobytes()))

        rows = np.concatenate([changed, absorbed])
        row_keys = np.array(keys, object)[rows["owner"]]
        columns = {name: rows[name] for name in _SPAN_FIELDS}
        is_absorbed = np.arange(len(rows)) >= len(changed)
        yield pd.DataFrame({key: row_keys, **columns, "absorbed": is_absorbed})

    # A time bucket is no longer than the gap, so all of its events belong to the same session.
    event_micros = unix_micros(ntz_to_utc_instant(col(time_col)))
    spans = events.select(
        key,
        time_bucket_start(col(time_col), gap_minutes).alias("slot"),
        event_micros.alias("start"),
        event_micros.alias("end"),
        lit(1).cast("long").alias("events"),
        col(value).alias("total"),
    )
    spans = map_side_combine(
        spans, start="min", end="max", events="sum", total="sum"
    ).drop("slot")
    output_schema = f"{key} string, start long, end long, events long, total double, absorbed boolean"
    shards = spans.withColumn("shard", pmod(xxhash64(key), _SHARDS)).groupBy("shard")
    updates = shards.applyInPandasWithState(
        update_shard_state,
        output_schema,
        "keys array<string>, sessions binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    session_bounds = [
        utc_instant_to_ntz(timestamp_micros(n)).alias(f"session_{n}")
        for n in ("start", "end")
    ]
    return updates.select(key, *session_bounds, "events", "total", "absorbed")


def _merge_sessions(
    existing: np.ndarray, new: list[np.ndarray], gap_micros: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge in `new` spans; return all sessions, changed ones, and absorbed `existing` ones."""
    spans = np.concatenate([existing, *new])
    # The sort is stable, so an existing session stays ahead of a new span with the same start.
    order = np.lexsort((spans["start"], spans["owner"]))
    spans = spans[order]
    is_new = order >= len(existing)
    # With a key's starts and ends sorted separately, gaps fall between end n and start n + 1.
    ends = spans["end"][np.lexsort((spans["end"], spans["owner"]))]
    starts_session = np.append(
        True,
        (np.diff(spans["owner"]) > 0) | (spans["start"][1:] > ends[:-1] + gap_micros),
    )
    start_indices = np.flatnonzero(starts_session)
    sessions = spans[start_indices]
    for name, ufunc in (("end", np.maximum), ("events", np.add), ("total", np.add)):
        sessions[name] = ufunc.reduceat(spans[name], start_indices)
    return (
        sessions,
        sessions[np.logical_or.reduceat(is_new, start_indices)],
        spans[~starts_session & ~is_new],
    )
