"""Load the DuckDB reference queries, stored next to the jobs, that independently define their output.

A query references input tables by name. It can also reference other queries by declaring them as
dependencies in a ``-- uses:`` line. ``$genres``, ``$habits`` and ``$shares`` expand to those
columns, while ``$genre_names`` and similar expand to lists of the column names as string literals.

Other placeholders expand to refresh settings. A query declared in a
``-- uses with trial settings:`` line is evaluated with those settings and exposed as ``trial_<name>``.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

from segmentry.schema import GENRES, HABITS, PROFILE_FIELDS, SHARES

_COLUMN_LISTS = {
    "genre": GENRES,
    "habit": HABITS,
    "share": SHARES,
    "profile_field": list(PROFILE_FIELDS),
    "profile_double": [
        name for name, sql_type in PROFILE_FIELDS.items() if sql_type == "double"
    ],
}
_PLACEHOLDERS = {
    **{
        f"{key}s": '"' + '", "'.join(columns) + '"'
        for key, columns in _COLUMN_LISTS.items()
    },
    **{f"{key}_names": str(columns) for key, columns in _COLUMN_LISTS.items()},
}
_STANDARD_SETTINGS = {
    "within_limits": "minutes_per_day < 600 AND titles_viewed < 1000",
    "distance": "list_distance(vector, centre)",
    "nearness": "distance",
    "affinity": "1 / distance",
}
_TRIAL_SETTINGS = {
    "within_limits": "minutes_per_day < 480 AND titles_viewed < 2000",
    "distance": "list_sum(list_transform(vector, lambda x, n: abs(x - centre[n])))",
    "nearness": "round(distance, 9)",
    "affinity": "1 / (distance * distance)",
}
# The standard and trial runs share this CTE so that each profile has the same row number in both.
_SHARED_WITH_TRIAL = "finite_profiles"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_files())


def _build_cte_query(
    name: str, settings: dict[str, str], outer_cte: str | None = None
) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        template = Template(_files()[cte_name].read_text(encoding="utf-8"))
        sql = template.safe_substitute(_PLACEHOLDERS | settings)
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        for dependency in re.findall(
            r"^-- uses with trial settings: (.+)$", sql, re.MULTILINE
        ):
            ctes[f"trial_{dependency}"] = _build_cte_query(
                dependency, _TRIAL_SETTINGS, _SHARED_WITH_TRIAL
            )
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    ctes.pop(outer_cte, None)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def load(name: str) -> str:
    """Return the named query with all of its dependencies prepended as CTEs."""
    return _build_cte_query(name, _STANDARD_SETTINGS)
