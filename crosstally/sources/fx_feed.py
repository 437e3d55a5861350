"""Parse exchange-rate feed responses, which are CSV documents quoting USD per EUR."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from crosstally.functions.casts import parse_date, parse_double
from crosstally.functions.columns import is_finite, evaluate_once
from crosstally.functions.csv_text import csv_fields, csv_records

# Names of the date and rate columns in the feed's CSV header.
_DATE_COLUMN = "TIME_PERIOD"
_QUOTE_COLUMN = "OBS_VALUE"


@dataclass(frozen=True)
class FallbackCalendar:
    """A constant exchange rate for every day in a date range, used when the feed fails."""

    start: date = date(2026, 1, 25)
    end: date = date(2026, 2, 15)
    eur_usd_rate: float = 1.082

    def __post_init__(self) -> None:
        if self.start > self.end or not self.eur_usd_rate > 0:
            raise ValueError(
                f"a fallback needs at least one day and a positive rate: {self}"
            )

    def quotes(self) -> Column:
        """Return an array of ``(rate_date, eur_usd_rate)`` from ``start`` to ``end`` inclusive."""
        rate = lit(float(self.eur_usd_rate))
        return transform(
            sequence(lit(self.start), lit(self.end)),
            lambda day: struct(day.alias("rate_date"), rate.alias("eur_usd_rate")),
        )


def get_latest_response(responses: DataFrame) -> DataFrame:
    """Return one row: the latest response, or all nulls (treated as a failure) if there is none."""
    latest = F.max(struct("fetched_at", "response_id", "status", "body"))
    return responses.agg(latest.alias("newest")).select("newest.*")


def decode_fx_feed(
    responses: DataFrame, fallback: FallbackCalendar | None = None
) -> DataFrame:
    """Parse each response into exchange rates and their inverses.

    A response with no valid quotes yields the full ``fallback`` calendar, or no rows if no
    fallback is given. The fallback never fills in individual missing dates.
    """
    is_fallback = expr("quotes IS NULL OR size(quotes) = 0")
    quotes = col("quotes")
    if fallback:
        quotes = when(is_fallback, fallback.quotes()).otherwise(quotes)
    return (
        _with_quotes(responses)
        .select("response_id", is_fallback.alias("is_fallback"), inline(quotes))
        .selectExpr(
            "response_id",
            "rate_date",
            "eur_usd_rate",
            "1 / eur_usd_rate AS usd_to_eur",
            "is_fallback",
        )
    )


def _with_quotes(responses: DataFrame) -> DataFrame:
    """Add each response's valid ``quotes``, resolving columns by that response's CSV header."""
    body = when(col("status") == 200, col("body"))
    header = get("records", 0)

    def get_field(record: Column, name: str) -> Column:
        return get(record, array_position(header, name).cast("int") - 1)

    parsed_quotes = transform(
        "records",
        lambda record: struct(
            parse_date(get_field(record, _DATE_COLUMN)).alias("rate_date"),
            parse_double(get_field(record, _QUOTE_COLUMN)).alias("eur_usd_rate"),
        ),
    )
    return responses.withColumn(
        "records", evaluate_once(transform(csv_records(body), csv_fields))
    ).withColumn("quotes", F.filter(parsed_quotes, _is_valid_quote))


def _is_valid_quote(quote: Column) -> Column:
    rate = quote["eur_usd_rate"]
    return quote["rate_date"].isNotNull() & is_finite(rate) & (rate != 0)
