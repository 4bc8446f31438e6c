"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.numeric import array_of
from segmentry.operators.markets import (
    MarketConfig,
    ProfileWindow,
    read_markets,
    collect_windows,
)
from segmentry.schema import FEATURES, KINDS, TABLES, to_ddl
from segmentry.session import create_empty_df
from segmentry.sources.files import HadoopFileSystem, require_input


@dataclass
class Tables:
    """The input tables in a folder, read with fixed schemas: ``tables["viewer_profiles"]``.

    ``replacements`` overrides tables by name, and ``market`` overrides all market settings.
    """

    spark: SparkSession
    folder: str
    replacements: Mapping[str, DataFrame] = field(default_factory=dict)
    market: MarketConfig | None = None

    def __post_init__(self):
        self._opened = dict(self.replacements)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(to_ddl(TABLES[name]))
            with require_input(name, self.path(name)):
                self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]

    def optional(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing (e.g. on a new install)."""
        if name in self._opened or HadoopFileSystem(self.spark).exists(self.path(name)):
            return self[name]
        return create_empty_df(self.spark, TABLES[name])

    def with_profiles_of(
        self, market: str | None, end_date: date | str | None
    ) -> "Tables":
        """Return a copy with the profiles filtered by market, end date or both.

        The filters are pushed down to the scan. Each unload is scaled by its own statistics, so
        excluding other unloads does not affect its results.
        """
        profiles_df = self["viewer_profiles"]
        if market:
            profiles_df = profiles_df.filter(F.col("country_code") == market.upper())
        if end_date:
            profiles_df = profiles_df.filter(
                F.col("profile_end") == date.fromisoformat(str(end_date))
            )
        return replace(
            self, replacements={**self.replacements, "viewer_profiles": profiles_df}
        )

    @cached_property
    def markets(self) -> list[MarketConfig]:
        """The market settings, cached on first read. If absent, all markets use the defaults."""
        return [self.market] if self.market else read_markets(self.optional("markets"))

    def windows(self, name: str) -> list[ProfileWindow]:
        """Return the profile windows present in a table, sorted by market and then oldest first."""
        return collect_windows(self[name], self.markets)

    def centroids(self, kinds: Sequence[str] = KINDS) -> DataFrame:
        """Read the stored centroids as ``kind, country_code, cluster_id, line_no, centre``."""
        key_columns = ["country_code", "cluster_id", "line_no"]
        centroid_dfs = (
            self[f"{kind}_centroids"].selectExpr(
                f"'{kind}' AS kind",
                *key_columns,
                f"{array_of(FEATURES[kind])} AS centre",
            )
            for kind in kinds
        )
        return reduce(DataFrame.union, centroid_dfs)

    def stream(self, name: str, max_bytes_per_batch: int) -> DataFrame:
        """Read a table as a file stream, processing files in arrival order."""
        reader = self.spark.readStream.schema(to_ddl(TABLES[name]))
        path = self.path(name)
        if not HadoopFileSystem(self.spark).is_folder(path):
            # A file stream source requires a folder or a glob, so match the single file by glob.
            path = f"{self.folder}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)
