"""Response parsing for the market sentiment API. Each response holds the full history as JSON."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, max_by, struct

from crosstally.functions.columns import evaluate_once
from crosstally.functions.dates import from_epoch
from crosstally.functions.json_text import parse_json_object

# Read numbers as strings so that one malformed value does not invalidate the whole response.
_BODY_SCHEMA = """struct<data: array<struct<
    timestamp: string, value: string, value_classification: string>>>"""


def get_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses whose ``observations`` are a non-empty array of objects."""
    return (
        responses.filter("status = 200")
        .withColumn(
            "observations",
            evaluate_once(parse_json_object(col("body"), _BODY_SCHEMA)["data"]),
        )
        .filter(
            "size(observations) > 0 AND forall(observations, day -> day IS NOT NULL)"
        )
    )


def decode_sentiment_feed(responses: DataFrame) -> DataFrame:
    """Return the latest valid response's history; malformed timestamps and scores become null."""
    latest_observations = max_by("observations", struct("fetched_at", "response_id"))
    observed_at = from_epoch(col("timestamp").try_cast("bigint"), timedelta(seconds=1))
    return (
        get_valid_responses(responses)
        .agg(latest_observations.alias("observations"))
        .select(inline("observations"))
        .select(
            observed_at.cast("date").alias("index_date"),
            col("value").try_cast("bigint").alias("index_value"),
            "value_classification",
        )
    )
