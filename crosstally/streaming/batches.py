"""``foreachBatch`` handlers that apply a micro-batch to the stored tables.

Late rows must never be dropped, so a watermark could never evict per-event state. That state is
therefore kept in date-partitioned tables instead of executor memory, and each batch processes
only the partitions it affects. All functions in this module are idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from crosstally import tables
from crosstally.operators import activity, marts, versions
from crosstally.plans.models import Models
from crosstally.scratch import snapshot
from crosstally.sources import exports
from crosstally.sources.key_index import KeyIndex
from crosstally.sources.logs import BatchLog
from crosstally.sources.upserts import (
    find_matching_rows,
    recover_and_read,
    overwrite_date_partitions,
    take_incoming,
    upsert,
)
from crosstally.sources.warehouse import Warehouse, distinct_dates, date_filter


def merge_export_lines(
    warehouse: Warehouse, lines: DataFrame, batch_id: int, by_header: bool = False
) -> None:
    """Quarantine lines that are malformed or lack an event key, and upsert the rest."""
    lines = exports.with_headers(lines) if by_header else lines
    valid_df, rejected_df = exports.split_export_lines(lines, require_key=True)
    warehouse.write_batch(tables.STREAM_REJECTED_LINES, rejected_df, batch_id)
    upsert(warehouse, tables.STREAMED_EVENTS, valid_df, _merge_latest_events)


def _merge_latest_events(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return versions.get_latest_events(stored.unionByName(incoming))


def recount_chain_volume(
    warehouse: Warehouse, models: Models, raw: DataFrame, batch_id: int
) -> None:
    """Log events with their volumes and recompute totals for dates that gain or lose an event.

    Each event is priced and written once; a superseded version is only recorded as a retraction.
    Subtracting it from a running sum would be cheaper, but a single extreme amount that is later
    corrected would destroy the sum's floating-point precision.
    """
    key_cols = list(tables.EVENT_KEY)
    date_col = "evt_block_date"
    events = snapshot(versions.get_latest_events(raw))
    superseded_versions = snapshot(
        _find_versions_superseded_by_batch(warehouse, events, batch_id)
    )
    priced_events = models.value(
        events.withColumn("version", struct("*")), eur=True, keep=["version"]
    )
    events_with_volumes = priced_events.select("version.*", "volume_usd", "volume_eur")
    version_log = BatchLog(warehouse, tables.EVENT_VERSIONS)
    retraction_log = BatchLog(warehouse, tables.RETRACTED_VERSIONS)
    KeyIndex(warehouse, tables.EVENT_VERSIONS).add(events)
    version_log.add(events_with_volumes, batch_id)
    retraction_log.add(superseded_versions, batch_id)

    dates = distinct_dates(
        events.select(date_col).union(superseded_versions.select(date_col)), date_col
    )
    logged_versions = version_log.read().filter(date_filter(date_col, dates))
    retracted_versions = retraction_log.read().filter(date_filter(date_col, dates))
    current_versions = logged_versions.withColumnsRenamed(
        {
            "batch_id": "version_batch_id",
            "chain": "source_chain",
            date_col: "block_date",
        }
    ).join(retracted_versions, [*key_cols, "version_batch_id"], "left_anti")
    totals = marts.aggregate_volume(current_versions, "source_chain", "block_date")
    overwrite_date_partitions(warehouse, tables.LIVE_CHAIN_VOLUME, totals, dates)


def _find_versions_superseded_by_batch(
    warehouse: Warehouse, events: DataFrame, batch_id: int
) -> DataFrame:
    """Return superseded versions, incoming or logged, for keys also seen in earlier batches."""
    prior_versions = (
        BatchLog(warehouse, tables.EVENT_VERSIONS)
        .read()
        .filter(col("batch_id") < batch_id)
    )
    matched_versions = snapshot(
        find_matching_rows(warehouse, tables.EVENT_VERSIONS, prior_versions, events)
    )
    incoming_versions = events.join(
        matched_versions, list(tables.EVENT_KEY), "left_semi"
    )
    candidate_versions = incoming_versions.withColumn(
        "batch_id", lit(batch_id)
    ).unionByName(matched_versions, allowMissingColumns=True)
    return versions.get_superseded_versions(candidate_versions).withColumnRenamed(
        "batch_id", "version_batch_id"
    )


def recount_bridge_hours(
    warehouse: Warehouse, max_delay: timedelta, raw: DataFrame, batch_id: int
) -> None:
    """Quarantine late rows, log on-time rows, and recompute hourly counts for affected dates."""
    is_late = activity.is_late(max_delay)
    on_time_events = activity.bridge_sightings(raw.filter(~is_late))
    warehouse.write_batch(tables.LATE_TRANSFERS, raw.filter(is_late), batch_id)
    event_log = BatchLog(warehouse, tables.BRIDGE_EVENTS)
    event_log.add(on_time_events, batch_id)
    events = event_log.read()
    dates = distinct_dates(events.filter(col("batch_id") == batch_id), "event_date")
    counts = activity.hourly_bridge_activity(
        events.filter(date_filter("event_date", dates))
    )
    warehouse.replace_partitions(tables.HOURLY_BRIDGE_ACTIVITY, counts)


def store_latest_prices(warehouse: Warehouse, changed: DataFrame, _: int) -> None:
    """Upsert the latest price of each token updated in this batch."""
    prices = snapshot(changed.withColumn("price_date", col("price_time").cast("date")))
    upsert(warehouse, tables.LATEST_PRICES, prices, take_incoming)


def extend_wallet_sessions(
    warehouse: Warehouse, gap: timedelta, raw: DataFrame, batch_id: int
) -> None:
    """Log actions not seen in earlier batches and merge them into sessions within ``gap``."""
    actions = snapshot(activity.wallet_actions(raw))
    action_dates = distinct_dates(actions, "event_date")
    if not action_dates:
        return
    action_log = BatchLog(warehouse, tables.WALLET_ACTIONS)
    prior_actions = action_log.read().filter(
        (col("batch_id") < batch_id) & date_filter("event_date", action_dates)
    )
    new_actions = snapshot(actions.join(prior_actions, actions.columns, "left_anti"))
    action_log.add(new_actions, batch_id)

    stored_sessions = recover_and_read(warehouse, tables.WALLET_SESSIONS)
    candidate_sessions = activity.filter_sessions_near_dates(
        stored_sessions, action_dates, gap
    )
    dates = {*action_dates, *distinct_dates(candidate_sessions, "start_date")}
    affected_sessions = stored_sessions.filter(date_filter("start_date", dates))
    updated_sessions = activity.extend_sessions(
        affected_sessions, new_actions, gap, batch_id
    )
    overwrite_date_partitions(
        warehouse, tables.WALLET_SESSIONS, updated_sessions, dates
    )
