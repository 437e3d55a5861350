"""Event-time aggregations maintained by streaming jobs: hourly activity and wallet sessions."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    sequence,
    zeroifnull,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import interval, period_number, period_start
from crosstally.operators.staging import with_payload
from crosstally.tables import EVENT_KEY

_TIMED_EVENT_KEY = [*EVENT_KEY, "evt_block_time"]
_EVENT_DATE = "date(evt_block_time) AS event_date"


def is_late(max_delay: timedelta) -> Column:
    """Return true for raw rows loaded more than ``max_delay`` after their block time."""
    return col("loaded_at") - col("evt_block_time") > interval(max_delay)


def bridge_sightings(raw: DataFrame) -> DataFrame:
    """Extract the bridge name, event key and time from raw rows with a non-null key and time."""
    return with_payload(
        raw.filter(all_not_null(*_TIMED_EVENT_KEY)), "bridge"
    ).selectExpr("payload.bridge AS bridge_name", *_TIMED_EVENT_KEY, _EVENT_DATE)


def hourly_bridge_activity(bridge_events: DataFrame) -> DataFrame:
    """Compute the distinct event count and latest event time per bridge and hour."""
    hour_start = period_start(col("evt_block_time"), timedelta(hours=1)).alias(
        "hour_start"
    )
    return bridge_events.groupBy("bridge_name", hour_start, "event_date").agg(
        count_distinct(*EVENT_KEY).alias("transfer_count"),
        F.max("evt_block_time").alias("last_event_time"),
    )


def wallet_actions(raw: DataFrame) -> DataFrame:
    """Deduplicate by sender, event key and time; an event with two timestamps is two actions."""
    return (
        raw.filter(all_not_null("evt_tx_from", *_TIMED_EVENT_KEY))
        .selectExpr("lower(evt_tx_from) AS wallet", *_TIMED_EVENT_KEY, _EVENT_DATE)
        .distinct()
    )


def filter_sessions_near_dates(
    sessions: DataFrame, dates: Collection[date], gap: timedelta
) -> DataFrame:
    """Return the sessions that an action on any of the given ``dates`` could be merged into."""
    candidate_dates = sequence(
        (col("session_start") - interval(gap)).cast("date"),
        (col("session_end") + interval(gap)).cast("date"),
    )
    # The first predicate is redundant, but can be pushed down to Parquet to skip old sessions.
    earliest_end = lit(min(dates)).cast("timestamp_ntz") - interval(gap)
    return sessions.filter(
        (col("session_end") >= earliest_end)
        & arrays_overlap(candidate_dates, lit(list(dates)))
    )


def extend_sessions(
    sessions: DataFrame, actions: DataFrame, gap: timedelta, batch_id: int
) -> DataFrame:
    """Merge a batch of new actions into sessions, splitting on inactivity longer than ``gap``.

    Actions in the same period of length ``gap`` always share a session, so they are pre-aggregated
    per period. This bounds the rows sorted per wallet by the time range, regardless of skew.
    Replays are idempotent: a session already updated by ``batch_id`` does not recount its actions.
    """
    periods = (
        actions.groupBy(
            "wallet", period_number(col("evt_block_time"), gap).alias("period")
        )
        .agg(
            F.min("evt_block_time").alias("session_start"),
            F.max("evt_block_time").alias("session_end"),
            count("*").alias("new_actions"),
        )
        .withColumn("new_batch_id", lit(batch_id).cast("bigint"))
    )
    wallet_window = Window.partitionBy("wallet").orderBy("session_start")
    previous_end = F.max("session_end").over(
        wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") - previous_end > interval(gap)
    count_delta = expr(
        "if(max(last_batch_id) = max(new_batch_id), 0, sum(new_actions))"
    )
    return (
        sessions.unionByName(periods, allowMissingColumns=True)
        .withColumn("follows_pause", is_new_session)
        .withColumn("session", count_if("follows_pause").over(wallet_window))
        .groupBy("wallet", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            (zeroifnull(F.sum("action_count")) + zeroifnull(count_delta)).alias(
                "action_count"
            ),
            greatest(F.max("last_batch_id"), F.max("new_batch_id")).alias(
                "last_batch_id"
            ),
        )
        .withColumn("start_date", col("session_start").cast("date"))
        .drop("session")
    )
