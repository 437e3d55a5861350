"""Exact aggregates for on-chain amounts of up to 78 digits, beyond Spark's 38-digit decimals.

Amounts are stored as zero-padded strings and summed in 18-digit limbs. Each limb is an ordinary
decimal sum that Spark can partially aggregate, and carries are propagated once per group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    lit,
    lpad,
    regexp_replace,
    struct,
    substring,
    when,
)

_MAX_DIGITS = 78
_LIMB_DIGITS = 18
_WIDTH = 5 * _LIMB_DIGITS


def zero_pad(text: Column) -> Column:
    """Zero-pad ``text`` to a fixed width so it sorts numerically; null unless 1 to 78 digits."""
    return when(text.rlike(rf"\A[0-9]{{1,{_MAX_DIGITS}}}\z"), lpad(text, _WIDTH, "0"))


def exact_max(digits: Column) -> Column:
    """Return the group maximum of amounts formatted by ``zero_pad``, as a decimal string."""
    return _strip_leading_zeros(F.max(digits))


def exact_sum(digits: Column) -> Column:
    """Return the group sum of amounts formatted by ``zero_pad``, as a decimal string."""
    limb_sums = [
        F.sum(
            substring(digits, start + 1, _LIMB_DIGITS)
            .cast("bigint")
            .cast("decimal(26, 0)")
        )
        for start in reversed(
            range(0, _WIDTH, _LIMB_DIGITS)
        )  # Least significant limb first.
    ]
    initial_acc = struct(lit(0).cast("bigint").alias("carry"), lit("").alias("digits"))
    return aggregate(
        array(*limb_sums),
        initial_acc,
        _add_limb,
        lambda acc: _strip_leading_zeros(
            concat(acc["carry"].cast("string"), acc["digits"])
        ),
    )


def _add_limb(lower: Column, limb_sum: Column) -> Column:
    value = limb_sum + lower["carry"]
    base = lit(10**_LIMB_DIGITS)
    limb = lpad((value % base).cast("string"), _LIMB_DIGITS, "0")
    return struct(
        call_function("div", value, base).alias("carry"),
        concat(limb, lower["digits"]).alias("digits"),
    )


def _strip_leading_zeros(digits: Column) -> Column:
    return regexp_replace(digits, r"\A0+(?=\d)", "")
