"""Token constants and conversions from on-chain amounts to fiat values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

# Placeholder address for a chain's native coin, and the number of decimals most tokens use.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"
DEFAULT_DECIMALS = 18


def amount_adjusted(amount: Column, decimals: Column) -> Column:
    """Convert an amount from base units to token units."""
    return try_divide(amount, F.pow(lit(10.0), decimals))


def volume_usd(token_amount: Column, price_usd: Column) -> Column:
    """Convert a decimal-adjusted token amount to USD; null, not zero, if the price is missing."""
    return token_amount * price_usd


def volume_eur(amount_usd: Column, usd_to_eur: Column) -> Column:
    """Convert USD to the reporting currency (EUR); null if the exchange rate is missing."""
    return amount_usd * usd_to_eur
