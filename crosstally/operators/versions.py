"""Deduplication and upserts for rows with duplicate or corrected versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from crosstally.functions.columns import all_not_null
from crosstally.tables import (
    EVENT_KEY,
    PRICE_KEY,
    RAW_TRANSFERS,
    TRANSFER_EXPORT,
    VALUED_FACT,
)

# The most recently loaded version takes precedence. The remaining columns break ties, so the
# result does not depend on row order.
_EVENT_PRECEDENCE = [
    "loaded_at",
    *(c for c in TRANSFER_EXPORT.columns if c not in EVENT_KEY),
]

# Events with conflicting versions are flagged in a bitmap of this many 64-bit words, which bounds
# the broadcast size. A false positive only adds an unnecessary tie-breaker to an event.
_BITMAP_WORDS = 2**22


def max_row_per_key(
    df: DataFrame, key_columns: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of the ``precedence`` columns per key, with nulls sorting lowest.

    Uses an aggregate instead of a window, so each task shuffles only one candidate per key
    regardless of the number of duplicates.
    """
    max_struct = F.max(struct(*precedence)).alias("greatest")
    return df.groupBy(*key_columns).agg(max_struct).select(*key_columns, "greatest.*")


def get_latest_events(raw_transfers: DataFrame) -> DataFrame:
    """Return the latest version of each transfer event, with all raw table columns."""
    events = raw_transfers.filter(all_not_null(*EVENT_KEY))
    return max_row_per_key(events, EVENT_KEY, _EVENT_PRECEDENCE).select(
        RAW_TRANSFERS.columns
    )


def with_precedence(raw_transfers: DataFrame) -> DataFrame:
    """Drop rows with an incomplete event key and add the ``precedence`` used by ``newest``.

    Load time is almost always sufficient. The full row is included as a tie-breaker only for
    events with conflicting rows at the same load time, so the payload can be parsed and dropped
    before versions are shuffled.
    """
    events = raw_transfers.filter(all_not_null(*EVENT_KEY)).withColumn(
        "event", xxhash64(*EVENT_KEY)
    )
    word_index = expr(f"pmod(shiftright(event, 6), {_BITMAP_WORDS})")
    bit_mask = "shiftleft(1L, int(event & 63))"
    # xxhash64 skips nulls, so hash each column's null flag as well.
    content_hash = xxhash64(*_EVENT_PRECEDENCE, *map(isnull, _EVENT_PRECEDENCE))
    conflict_bitmap = (
        events.withColumn("content", content_hash)
        .groupBy("event", "loaded_at")
        .agg(expr("min(content) != max(content) AS differ"))
        .filter("differ")
        .groupBy(word_index.alias("word"))
        .agg(expr(f"bit_or({bit_mask}) AS marks"))
    )
    tie_breaker = when(expr(f"marks & {bit_mask} != 0"), struct(*_EVENT_PRECEDENCE))
    return (
        events.withColumn("word", word_index)
        .join(broadcast(conflict_bitmap), "word", "left")
        .select(
            *raw_transfers.columns,
            struct("loaded_at", tie_breaker.alias("row")).alias("precedence"),
        )
    )


def newest(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``precedence`` for each key.

    Before the shuffle, Spark keeps one row per key in each task and prunes unused columns.
    """
    rank = row_number().over(
        Window.partitionBy(*key_columns).orderBy(desc("precedence"))
    )
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank", "precedence")


def get_rows_missing_key(raw_transfers: DataFrame) -> DataFrame:
    """Return the rows that ``get_latest_events`` drops because their event key is incomplete."""
    return raw_transfers.filter(~all_not_null(*EVENT_KEY))


def get_superseded_versions(event_log: DataFrame) -> DataFrame:
    """Return all but the latest version of each event.

    The log holds one row per event and ``batch_id``. Among identical versions, the one from the
    earliest batch is treated as current.
    """
    latest_first = [*map(desc, _EVENT_PRECEDENCE), "batch_id"]
    rank = row_number().over(Window.partitionBy(*EVENT_KEY).orderBy(*latest_first))
    return event_log.withColumn("rank", rank).filter("rank > 1").drop("rank")


def merge_events(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming events, returning each event's latest version with its ``change_type``.

    The change type is relative to the initially stored table, so the merge is idempotent and
    order-independent.
    """
    # Incoming rows have a null change type, so an identical stored row takes precedence.
    latest_version = F.max(
        struct(*_EVENT_PRECEDENCE, col("change_type").alias("winner_change"))
    )
    in_initial_table = bool_or(col("change_type") != "inserted")
    new_change_type = when(col("was_in_first_table"), "updated").otherwise("inserted")
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(
            latest_version.alias("winner"), in_initial_table.alias("was_in_first_table")
        )
        .select(*EVENT_KEY, "winner.*", "was_in_first_table")
        .withColumn("change_type", coalesce("winner_change", new_change_type))
        .select(*RAW_TRANSFERS.columns, "change_type")
    )


def merge_valued(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert valued events by latest load time, preferring the incoming row on ties."""
    inputs = [
        df.withColumn("precedence", struct("loaded_at", lit(priority).alias("side")))
        for priority, df in enumerate([stored, incoming])
    ]
    return newest(inputs[0].unionByName(inputs[1]), VALUED_FACT.key)


def merge_prices(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming daily prices with each key's initially stored price and ``change_type``."""
    initial_prices = stored.select(*PRICE_KEY, "previous_price_usd")
    change_type = when(col("previous_price_usd").isNull(), "inserted").otherwise(
        "updated"
    )
    return incoming.join(initial_prices, list(PRICE_KEY), "left").withColumn(
        "change_type", change_type
    )
