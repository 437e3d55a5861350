"""Request planning and response parsing for the price API."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    forall,
    get,
    lit,
    lower,
    rint,
    size,
    when,
    zeroifnull,
)

from crosstally.functions.columns import is_finite, evaluate_once
from crosstally.functions.dates import from_epoch
from crosstally.functions.json_text import parse_json_object
from crosstally.functions.tokens import ZERO_ADDRESS
from crosstally.operators.versions import max_row_per_key

_REQUEST_KEY = ["chain", "raw_address"]
TOKEN_KEY = ["chain", "token_address"]

# For quotes with the same timestamp, prefer the latest response, then the highest price.
QUOTE_PRECEDENCE = ["fetched_at", "response_id", "price_usd"]


def plan_price_requests(
    tokens: DataFrame, platforms: DataFrame, native_tokens: DataFrame
) -> DataFrame:
    """Resolve each ``(chain, raw_address)`` to a request, or to a ``skip_reason``.

    A native coin is priced through its wrapped token. Both lookups have one row per chain.
    """
    wrapped_tokens = native_tokens.selectExpr(
        "chain_name AS chain", "wrapped_native_token_address"
    )
    token_address = when(
        col("raw_address") == ZERO_ADDRESS, col("wrapped_native_token_address")
    ).otherwise(col("raw_address"))
    skip_reason = when(col("platform_id").isNull(), "no platform mapping").when(
        token_address.isNull(), "no native token mapping"
    )
    return (
        tokens.join(platforms, "chain", "left")
        .join(wrapped_tokens, "chain", "left")
        .select(
            *_REQUEST_KEY,
            token_address.alias("token_address"),
            "platform_id",
            skip_reason.alias("skip_reason"),
        )
    )


def join_latest_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``pairs`` column from each request's latest successful response.

    The column is null if the request was skipped or the response is missing or malformed.
    """
    latest_responses = max_row_per_key(
        responses.filter("status = 200"),
        _REQUEST_KEY,
        ["fetched_at", "response_id", "body"],
    )
    joined_df = requests.join(latest_responses, _REQUEST_KEY, "left").withColumn(
        "body", when(col("skip_reason").isNull(), col("body"))
    )
    return _with_price_pairs(joined_df).select(*requests.columns, "pairs")


def raw_prices(answered: DataFrame) -> DataFrame:
    """Explode each request's ``pairs`` into raw price rows, without filtering or deduplication."""
    return _explode_price_points(answered, *TOKEN_KEY, "raw_address").select(
        *TOKEN_KEY,
        "raw_address",
        col("price_time").cast("date").alias("price_date"),
        "price_usd",
    )


def decode_price_feed(responses: DataFrame) -> DataFrame:
    """Return raw price rows from all successful responses, whether or not a transfer uses them."""
    return raw_prices(_with_price_pairs(responses.filter("status = 200")))


def skipped_tokens(answered: DataFrame) -> DataFrame:
    """Return the requests that yielded no prices, with the reason and the affected address."""
    was_requested = col("skip_reason").isNull()
    address = when(was_requested, col("token_address")).otherwise(col("raw_address"))
    return answered.filter("pairs IS NULL OR size(pairs) = 0").select(
        *_REQUEST_KEY,
        address.alias("address"),
        coalesce("skip_reason", lit("no price data returned")).alias("reason"),
    )


def extract_valid_quotes(responses: DataFrame) -> DataFrame:
    """Return all positive, finite prices from successful responses. Supports streaming input."""
    series = _with_price_pairs(responses.filter("status = 200")).withColumn(
        "token_address", lower("token_address")
    )
    price = col("price_usd")
    return _explode_price_points(
        series, *TOKEN_KEY, "fetched_at", "response_id"
    ).filter((price > 0) & is_finite(price) & col("price_time").isNotNull())


def price_ticks(responses: DataFrame) -> DataFrame:
    """Deduplicate quotes from overlapping responses to one price per token and timestamp."""
    tick_key = [*TOKEN_KEY, "price_time"]
    return max_row_per_key(
        extract_valid_quotes(responses), tick_key, QUOTE_PRECEDENCE
    ).select(*tick_key, "price_usd")


def summarize_response_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses, distinct tokens and price points by fetch date, chain and ``outcome``."""
    outcome = expr("""CASE WHEN status IS NULL THEN 'timeout'
                WHEN status = 404 THEN 'unknown token'
                WHEN status = 429 THEN 'rate limited'
                WHEN status != 200 THEN 'other error'
                WHEN pairs IS NULL THEN 'malformed body'
                WHEN size(pairs) = 0 THEN 'empty series'
                ELSE 'ok' END AS outcome""")
    cleaned_responses = responses.withColumn(
        "body", when(col("status") == 200, col("body"))
    )
    return (
        _with_price_pairs(cleaned_responses)
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"), "chain", outcome)
        .agg(
            count("*").alias("response_count"),
            count_distinct(lower("token_address")).alias("token_count"),
            zeroifnull(F.sum(array_size("pairs"))).alias("point_count"),
        )
    )


def _with_price_pairs(responses: DataFrame) -> DataFrame:
    """Parse each body into ``[epoch milliseconds, price]`` pairs, or null if any is invalid."""
    parsed_body = parse_json_object(col("body"), "struct<prices: array<array<double>>>")
    valid_series = F.filter(
        array(parsed_body["prices"]), lambda pairs: forall(pairs, _is_valid_pair)
    )
    return responses.withColumn("pairs", evaluate_once(get(valid_series, 0)))


def _is_valid_pair(pair: Column) -> Column:
    return (size(pair) == 2) & (get(pair, 0) == rint(get(pair, 0)))


def _explode_price_points(series: DataFrame, *passthrough_cols: str) -> DataFrame:
    pair = col("pair")
    return series.select(*passthrough_cols, explode("pairs").alias("pair")).select(
        *passthrough_cols,
        from_epoch(pair[0], timedelta(milliseconds=1)).alias("price_time"),
        pair[1].alias("price_usd"),
    )
