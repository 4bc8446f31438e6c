"""Registry of the jobs available to the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from segmentry.plans.deliveries import jobs as deliveries
from segmentry.plans.history import jobs as history
from segmentry.plans.models import jobs as models
from segmentry.plans.profiles import jobs as profiles
from segmentry.plans.refresh import jobs as refresh
from segmentry.plans.segments import jobs as segments
from segmentry.plans.text import jobs as text
from segmentry.plans.titles import jobs as titles
from segmentry.streaming import jobs as streaming

_MODULES = (
    refresh,
    deliveries,
    profiles,
    segments,
    models,
    history,
    titles,
    text,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
