"""Output tables of a refresh, partitioned by market and date."""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.dates import parse_date_tag
from segmentry.operators.markets import ProfileWindow, UnloadKey
from segmentry.operators.scoring import scores_type
from segmentry.schema import KINDS, LABEL_FILE_FIELDS, SCORE_FIELDS
from segmentry.sources.files import HadoopFileSystem
from segmentry.sources.partitioned import PartitionedTable

WINDOW_KEYS = ["country_code", "window_tag"]

_WINDOW_FIELDS = dict.fromkeys(WINDOW_KEYS, "string")
_MEMBER_FIELDS = {
    **_WINDOW_FIELDS,
    "profile_begin": "date",
    "profile_end": "date",
    "customer_id": "bigint",
    "is_high_streamer": "int",
    "profile_key": "bigint",
}
_SCORED_FIELDS = {
    **_MEMBER_FIELDS,
    **{f"{kind}_scores": scores_type() for kind in KINDS},
    "minutes_viewed": "double",
    "titles_viewed": "int",
    "days_active_rate": "double",
    "percentages": "array<double>",
}
_LABEL_FIELDS = {
    **_MEMBER_FIELDS,
    **{f"segment_{kind}_id": "bigint" for kind in KINDS},
    **{f"{kind}_probability": "double" for kind in KINDS},
}


class Manifest(NamedTuple):
    """Metadata for one unload's scoring run. ``sizes`` maps each output to its size in bytes."""

    window_tag: str
    settings: dict
    n_labels: int
    n_high_dropped: int
    n_low_dropped: int
    sizes: dict[str, int]


def window_partitions(windows: Iterable[ProfileWindow]) -> list[tuple[str, str]]:
    """Return the partition values for the given windows."""
    return [(window.country_code, window.window_tag) for window in windows]


def _score_partitions(windows: Iterable[ProfileWindow]) -> list[tuple[str, str, str]]:
    return [
        (kind, *partition) for partition in window_partitions(windows) for kind in KINDS
    ]


class RefreshStore:
    """Storage for the outputs of all refreshes that share an output folder.

    ``scored_profiles`` stores each profile's distances with its unscaled measures, so reports
    avoid a join back to the raw profiles. ``labels`` and the score files are narrow tables for
    downstream jobs. A manifest is written last to mark the scoring outputs as complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files = HadoopFileSystem(spark)

        def make_table(name: str, *table_args) -> PartitionedTable:
            return PartitionedTable(spark, f"{folder}/{name}", *table_args)

        score_fields = {**SCORE_FIELDS, "kind": "string", **_WINDOW_FIELDS}
        partition_fields = {"market": "string", "profile_end": "date"}
        self.scored_profiles = make_table(
            "scored_profiles", _SCORED_FIELDS, WINDOW_KEYS
        )
        self.labels = make_table("labels", _LABEL_FIELDS, WINDOW_KEYS)
        self._scores = make_table("scores", score_fields, ["kind", *WINDOW_KEYS], "csv")
        self._label_folders = make_table(
            "quartile_labels",
            LABEL_FILE_FIELDS | partition_fields,
            [*partition_fields],
            "csv",
        )

    def write_scores(
        self, scores_df: DataFrame, windows: Iterable[ProfileWindow]
    ) -> None:
        """Overwrite both score tables for the given windows, as headerless five-column CSV."""
        self._scores.replace_partitions(scores_df, _score_partitions(windows))

    def read_scores(self, windows: Iterable[ProfileWindow]) -> DataFrame:
        """Read the given windows' scores, deriving the kind and unload from the partition path."""
        scores_df = self._scores.read(_score_partitions(windows))
        return scores_df.selectExpr(
            "*", f"{parse_date_tag('right(window_tag, 8)')} AS profile_end"
        )

    def write_label_folders(
        self, labels_df: DataFrame, unloads: Iterable[UnloadKey]
    ) -> None:
        """Overwrite the quartile labels for the given unloads, as headerless eight-column CSV."""
        output_df = labels_df.selectExpr("*", "country_code AS market")
        self._label_folders.replace_partitions(output_df, unloads)

    def read_label_folders(self, unloads: Iterable[UnloadKey]) -> DataFrame:
        """Read the quartile labels for the given unloads."""
        return self._label_folders.read(unloads).drop("market")

    def _manifest_path(self, unload: UnloadKey) -> str:
        country_code, profile_end = unload
        return (
            f"{self.folder}/manifests/{country_code.lower()}_{profile_end:%Y%m%d}.json"
        )

    def _sizes(self, partition: tuple[str, str]) -> dict[str, int]:
        folders = {
            "scored_profiles": self.scored_profiles.folder_of(partition),
            "labels": self.labels.folder_of(partition),
            **{
                f"{kind}_scores": self._scores.folder_of((kind, *partition))
                for kind in KINDS
            },
        }
        return {output: self._files.size(folder) for output, folder in folders.items()}

    def begin_scoring(self, window: ProfileWindow) -> None:
        """Invalidate the previous run's manifest before its outputs are overwritten."""
        path = self._manifest_path(window.unload)
        if self._files.exists(path):
            self._files.write_text(path, "")

    def finish_scoring(
        self, window: ProfileWindow, settings: dict, **counts: int
    ) -> None:
        """Mark scoring as complete by writing a manifest with the window's current output sizes."""
        sizes = self._sizes((window.country_code, window.window_tag))
        manifest = Manifest(window.window_tag, settings, sizes=sizes, **counts)
        manifest_json = json.dumps(manifest._asdict(), indent=2)
        self._files.write_text(self._manifest_path(window.unload), manifest_json)

    def finished_scoring(self, unload: UnloadKey) -> Manifest | None:
        """Return an unload's manifest, or None if scoring is incomplete or output sizes changed."""
        path = self._manifest_path(unload)
        if not self._files.exists(path):
            return None
        try:
            manifest = Manifest(**json.loads(self._files.read_text(path)))
        except (json.JSONDecodeError, TypeError):
            return None
        return (
            manifest
            if manifest.sizes == self._sizes((unload[0], manifest.window_tag))
            else None
        )
