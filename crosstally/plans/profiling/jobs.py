"""Jobs that profile the raw tables. Counts are of raw records and include duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally import tables
from crosstally.operators import profiling
from crosstally.operators.joins import union_all
from crosstally.sources.warehouse import Warehouse


def transfers_per_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per source chain."""
    return profiling.transfers_per_chain(_read_raw_transfers(spark, data_dir))


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per chain and sending asset address."""
    return profiling.token_frequency(_read_raw_transfers(spark, data_dir))


def native_transfers_per_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw native coin transfers per chain."""
    return profiling.native_transfers_per_chain(_read_raw_transfers(spark, data_dir))


def bridge_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per bridge."""
    return profiling.bridge_frequency(_read_raw_transfers(spark, data_dir))


def top_integrators(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` integrators by raw event count."""
    return profiling.top_integrators(_read_raw_transfers(spark, data_dir), k)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload schema drift by listing keys, their JSON types and first occurrence."""
    return profiling.payload_field_profile(_read_raw_transfers(spark, data_dir))


def raw_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a load by reporting the row count and date coverage of each raw table."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        profiling.profile_date_coverage(warehouse.read(table), date_column).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, date_column in tables.RAW_DATE_COLUMNS.items()
    )


def price_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices, chains and tokens in the raw price table."""
    return profiling.price_feed_coverage(
        Warehouse(spark, data_dir).read(tables.RAW_TOKEN_PRICES)
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each label occurs in the sentiment history."""
    return profiling.sentiment_distribution(
        Warehouse(spark, data_dir).read(tables.RAW_FEAR_GREED)
    )


def latest_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the most recent stored USD to EUR rate."""
    return profiling.latest_fx_rate(
        Warehouse(spark, data_dir).read(tables.RAW_EUR_RATES)
    )


def _read_raw_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(tables.RAW_TRANSFERS)
