"""Per-market settings and the date windows derived from them."""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.dates import (
    format_date_tag,
    previous_month_end,
    window_start_date,
)
from segmentry.operators.bounded import collect_parameters
from segmentry.schema import UNLOAD_KEYS

UnloadKey = tuple[str, date]


@dataclass(frozen=True)
class MarketConfig:
    """Refresh settings for one market. Unlisted markets use the defaults."""

    country_code: str
    marketplace_id: int | None = None
    monthly_refresh_rate: int = 3
    yearly_cadence: int = 3
    min_customers: int = 1000

    def __post_init__(self):
        if not re.fullmatch("[A-Z]{2}", self.country_code):
            raise ValueError(
                f"a market is named by two capital letters, not {self.country_code!r}"
            )


class ProfileWindow(NamedTuple):
    """The refresh window for one market and end date."""

    country_code: str
    profile_end: date
    prev_end: date
    window_tag: str

    @property
    def unload(self) -> UnloadKey:
        """The market and end date of this refresh."""
        return self.country_code, self.profile_end

    @property
    def previous_unload(self) -> UnloadKey:
        """The market and end date of the previous refresh, used for comparison."""
        return self.country_code, self.prev_end


def read_markets(settings: DataFrame) -> list[MarketConfig]:
    """Read market configs, using defaults for nulls and keeping each market's lowest-id row."""
    markets = {}
    for row in sorted(
        collect_parameters(settings, "markets"), key=lambda row: row.marketplace_id
    ):
        overrides = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        markets.setdefault(row.country_code, MarketConfig(**overrides))
    return list(markets.values())


def market_setting_sql(markets: Iterable[MarketConfig], name: str) -> str:
    """Return SQL that looks up the named setting for each row's market."""
    default = getattr(MarketConfig, name)
    default_sql = "NULL" if default is None else f"{default:d}"
    when_clauses = " ".join(
        f"WHEN '{market.country_code}' THEN {getattr(market, name):d}"
        for market in markets
        if getattr(market, name) != default
    )
    value_sql = (
        f"CASE country_code {when_clauses} ELSE {default_sql} END"
        if when_clauses
        else default_sql
    )
    return f"cast({value_sql} AS {'bigint' if name == 'marketplace_id' else 'int'})"


def window_date_exprs(markets: Sequence[MarketConfig]) -> dict[str, str]:
    """Return SQL expressions for the dates of each row's current and previous profile windows."""
    years_sql = market_setting_sql(markets, "yearly_cadence")
    begin_sql = window_start_date("profile_end", years_sql)
    prev_end_sql = previous_month_end(
        "profile_end", market_setting_sql(markets, "monthly_refresh_rate")
    )
    return {
        "profile_begin": begin_sql,
        "prev_begin": window_start_date(prev_end_sql, years_sql),
        "prev_end": prev_end_sql,
        "window_tag": format_date_tag(begin_sql, "profile_end"),
    }


def with_window_dates(df: DataFrame, markets: Sequence[MarketConfig]) -> DataFrame:
    """Add the :func:`window_date_exprs` columns to a DataFrame that has the unload keys."""
    date_exprs = window_date_exprs(markets)
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in date_exprs.items())
    )


def collect_windows(
    df: DataFrame, markets: Sequence[MarketConfig]
) -> list[ProfileWindow]:
    """Collect the window of each distinct unload in ``df``, sorted by market and end date."""
    windows_df = with_window_dates(df.selectExpr(*UNLOAD_KEYS).distinct(), markets)
    rows = collect_parameters(windows_df.selectExpr(*ProfileWindow._fields), "unloads")
    return sorted(ProfileWindow(*row) for row in rows)


def get_unload_keys(windows: Iterable[ProfileWindow]) -> set[UnloadKey]:
    """Return the distinct ``(country_code, profile_end)`` keys of the given windows."""
    return {window.unload for window in windows}


def filter_windows_with_previous(
    windows: Iterable[ProfileWindow], unload_keys: Collection[UnloadKey]
) -> list[ProfileWindow]:
    """Return the windows whose previous refresh is in ``unload_keys``."""
    return [window for window in windows if window.previous_unload in unload_keys]


def create_windows_df(
    spark: SparkSession, windows: Iterable[ProfileWindow]
) -> DataFrame:
    """Create a DataFrame of ``country_code, profile_end, prev_end`` with one row per window."""
    fields = {
        "country_code": pa.string(),
        "profile_end": pa.date32(),
        "prev_end": pa.date32(),
    }
    rows = [window._asdict() for window in windows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(fields)))
