"""The settings of one installation, read from a TOML file. See ``examples/ledgerflow.toml``."""

import tomllib
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerflow.analytics.spending import DEFAULT_BUDGETS, Budgets
from ledgerflow.reports.categories import DEFAULT_RULES, CategoryRules
from ledgerflow.sources.configured import Source, SourceFiles, validate_sources
from ledgerflow.sources.dataset import Dataset, Tables
from ledgerflow.sources.feed import FEED_LOOKBACK_DAYS
from ledgerflow.sources.layouts import Layouts, validate_layouts, with_layouts


class ConfigError(ValueError):
    """Raised when a config file is unreadable or invalid."""


@dataclass(frozen=True)
class Config:
    """Warehouse location, input sources, category rules and budgets.

    Input comes from either the files in ``sources`` or the Parquet tables under ``raw_tables``.
    """

    warehouse: str
    sources: Sequence[Source] = ()
    raw_tables: str | None = None
    exchange: bool = True
    feed: bool = True
    feed_days: int = FEED_LOOKBACK_DAYS
    layouts: Mapping[str, Layouts] = field(default_factory=dict)
    categories: CategoryRules = field(default_factory=lambda: DEFAULT_RULES)
    budgets: Budgets = field(default_factory=lambda: DEFAULT_BUDGETS)

    def __post_init__(self) -> None:
        validate_sources(self.sources)
        validate_layouts(self.layouts)
        if self.sources and self.raw_tables:
            raise ValueError("Give either sources or raw_tables, not both.")
        if any(isinstance(keywords, str) for keywords in self.categories.values()):
            raise ValueError("Each category takes a list of texts.")

    def raw_input(self, spark: SparkSession) -> Tables:
        """Return the source registry and the raw tables, keyed by table name."""
        raw_dir = self.raw_tables
        tables = (
            Dataset(spark, raw_dir) if raw_dir else SourceFiles(spark, self.sources)
        )
        if not self.layouts:
            return tables
        registry_df = with_layouts(tables["source_registry"], self.layouts)
        return ChainMap({"source_registry": registry_df}, tables)


def read_config(path: str) -> Config:
    """Load a config file. Unknown keys raise an error so that typos do not go unnoticed."""
    try:
        with open(path, "rb") as file:
            settings = tomllib.load(file, parse_float=Decimal)
        sources = [Source(**source) for source in settings.pop("sources", [])]
        return Config(sources=sources, **settings)
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error
