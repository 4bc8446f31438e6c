"""Refresh configuration shared by all markets."""

from dataclasses import asdict, dataclass

from segmentry.operators import scoring
from segmentry.operators.features import DEFAULT_OUTLIER_LIMITS, OutlierLimits


@dataclass(frozen=True)
class RefreshSettings:
    """Outlier limits, distance metric, link function and number of top titles for a refresh."""

    max_minutes_per_day: float = DEFAULT_OUTLIER_LIMITS.minutes_per_day
    max_titles_viewed: int = DEFAULT_OUTLIER_LIMITS.titles_viewed
    metric: str = "euclidean"
    link: str = "inverse"
    top_titles: int = 100

    def __post_init__(self):
        self.scoring_options()
        if (
            not min(self.max_minutes_per_day, self.max_titles_viewed, self.top_titles)
            > 0
        ):
            raise ValueError(
                "the outlier limits and the number of top titles must be above 0"
            )

    @property
    def limits(self) -> OutlierLimits:
        """The exclusive upper bounds used to filter out outlier profiles."""
        return OutlierLimits(self.max_minutes_per_day, self.max_titles_viewed)

    def scoring_options(self) -> dict:
        """Return the options for ``scoring.score``; raise if the metric or link function is unknown."""
        return {
            "metric": scoring.resolve_metrics([self.metric])[self.metric],
            "links": {"probability": scoring.get_link(self.link)},
            # With non-Euclidean metrics, centroid distances often tie up to floating-point error.
            "tie_decimals": None if self.metric == "euclidean" else 9,
        }

    def of_step_one(self) -> dict:
        """Return the scoring step's settings, which the stored scores and labels depend on."""
        return {
            name: value for name, value in asdict(self).items() if name != "top_titles"
        }


DEFAULT_SETTINGS = RefreshSettings()
