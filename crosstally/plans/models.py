"""Staging and fact models shared by jobs, defined over the tables in one folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crosstally import tables
from crosstally.operators import market_data, staging, valuation, versions
from crosstally.plans.lineage import is_current
from crosstally.scratch import snapshot
from crosstally.sources.warehouse import Warehouse
from crosstally.tables import Table


@dataclass(frozen=True)
class Models:
    """Lazy DataFrames for the staging models and the two facts.

    Facts are derived from the raw tables. A stored fact is reused only if its lineage shows
    that no input has changed since it was built. DataFrames in ``given`` override the
    corresponding stored tables.
    """

    store: Warehouse
    missing_is_empty: bool = False
    given: Mapping[Table, DataFrame] = field(default_factory=dict)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create models backed by the tables in ``data_dir``."""
        return cls(Warehouse(spark, data_dir))

    def read(self, table: Table) -> DataFrame:
        """Read a table from the warehouse, or return its override from ``given``."""
        if table in self.given:
            return self.given[table]
        return (
            self.store.read_or_empty(table)
            if self.missing_is_empty
            else self.store.read(table)
        )

    def has_current(self, table: Table, fact: Table | None = None) -> bool:
        """Return whether a fact, or a mart built from ``fact``, is stored and up to date."""
        return not self.given and is_current(self.store, table, fact or table)

    @cached_property
    def raw_transfers(self) -> DataFrame:
        """All raw transfer records, including duplicates and revisions."""
        return self.read(tables.RAW_TRANSFERS)

    @cached_property
    def events(self) -> DataFrame:
        """The latest version of each event; unused columns are pruned before the shuffle."""
        return versions.newest(
            versions.with_precedence(self.raw_transfers), tables.EVENT_KEY
        )

    @cached_property
    def transfers(self) -> DataFrame:
        """The latest staged version of each event, including ``loaded_at``."""
        raw_df = versions.with_precedence(self.raw_transfers)
        staged_df = self._stage(raw_df, ["loaded_at", "precedence"])
        return versions.newest(staged_df, tables.VALUED_FACT.key)

    @cached_property
    def native_tokens(self) -> DataFrame:
        """The lookup from each chain's native coin to its wrapped token."""
        return self.read(tables.CHAIN_NATIVE_TOKENS)

    @cached_property
    def token_decimals(self) -> DataFrame:
        """The manually maintained token decimals lookup."""
        return self.read(tables.TOKEN_DECIMALS)

    @cached_property
    def stg_transfers(self) -> DataFrame:
        """The raw transfers with parsed payloads, including duplicates."""
        return staging.stage_transfers(self.raw_transfers, self.native_tokens)

    @cached_property
    def stg_token_prices(self) -> DataFrame:
        """The positive prices, with token decimals."""
        return staging.stage_prices(
            self.read(tables.RAW_TOKEN_PRICES), self.token_decimals
        )

    @cached_property
    def stg_eur_rates(self) -> DataFrame:
        """The published exchange rates."""
        return staging.stage_fx_rates(self.read(tables.RAW_EUR_RATES))

    @cached_property
    def stg_fear_greed(self) -> DataFrame:
        """The published sentiment scores."""
        return staging.stage_sentiment(self.read(tables.RAW_FEAR_GREED))

    @property
    def staging_views(self) -> dict[str, DataFrame]:
        """The four staging models, keyed by view name."""
        return {
            "stg_transfers": self.stg_transfers,
            "stg_token_prices": self.stg_token_prices,
            "stg_eur_rates": self.stg_eur_rates,
            "stg_fear_greed": self.stg_fear_greed,
        }

    @cached_property
    def daily_prices(self) -> DataFrame:
        """One price per chain, token and day."""
        return market_data.daily_prices(self.read(tables.RAW_TOKEN_PRICES))

    def enrich(self, raw_df: DataFrame) -> DataFrame:
        """Build enriched fact rows from a batch or streaming DataFrame of raw transfers."""
        return valuation.enrich_transfers(
            staging.stage_transfers(raw_df, self.native_tokens),
            self.stg_token_prices,
            self.stg_eur_rates,
            self.stg_fear_greed,
        )

    def enriched(self) -> DataFrame:
        """Return the enriched fact: raw records joined to every matching price, rate and score."""
        if self.has_current(tables.ENRICHED_FACT):
            return self.read(tables.ENRICHED_FACT)
        return self.enrich(self.raw_transfers)

    def enriched_in_bulk(self) -> DataFrame:
        """Build the enriched fact for a full write, using partial broadcast to limit shuffling."""
        return valuation.enrich_with_partial_broadcast(
            self._stage(self.raw_transfers, ()),
            self.stg_token_prices,
            self.stg_eur_rates,
            self.stg_fear_greed,
        )

    def stored_enriched(self, *columns: str) -> DataFrame:
        """Return enriched fact columns for reuse, from storage if current or else a snapshot."""
        if self.has_current(tables.ENRICHED_FACT):
            return self.read(tables.ENRICHED_FACT).select(*columns)
        return snapshot(self.enrich(self.raw_transfers).select(*columns))

    def value(
        self,
        events_df: DataFrame,
        eur: bool = False,
        sentiment: bool = False,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Value the given events in USD, optionally joining EUR rates and sentiment."""
        return self._value_staged(self._stage(events_df, keep), eur, sentiment, keep)

    def versioned(self, events_df: DataFrame | None = None) -> DataFrame:
        """Value the given events (all by default) using the stored valued fact's schema."""
        staged_df = (
            self.transfers
            if events_df is None
            else self._stage(events_df, ["loaded_at"])
        )
        return self._value_staged(
            staged_df, eur=True, sentiment=True, keep=["loaded_at"]
        )

    def _stage(self, events_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return staging.stage_transfers(
            events_df, self.native_tokens, parse_once=True, keep=keep
        )

    def _value_staged(
        self, staged_df: DataFrame, eur: bool, sentiment: bool, keep: Sequence[str] = ()
    ) -> DataFrame:
        valued_df = valuation.value_in_usd(
            staged_df, self.daily_prices, self.token_decimals
        )
        if eur:
            valued_df = valuation.with_eur(valued_df, self.read(tables.RAW_EUR_RATES))
        if sentiment:
            valued_df = valuation.with_sentiment(
                valued_df, self.read(tables.RAW_FEAR_GREED)
            )
        fact_columns = [
            name for name in tables.VALUED_FACT.columns if name in valued_df.columns
        ]
        return valued_df.selectExpr(*fact_columns, *keep)

    def valued(self, eur: bool = False, sentiment: bool = False) -> DataFrame:
        """Return the valued fact, one row per event, with at least the requested enrichments."""
        if self.has_current(tables.VALUED_FACT):
            return self.read(tables.VALUED_FACT)
        return self._value_staged(self.transfers, eur, sentiment)
