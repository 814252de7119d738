"""Reference DuckDB queries that specify each job's output, using views named after the input tables.

The queries live in the ``sql`` folders next to the jobs. They favour readability over performance, and the
tests check job output against them. A ``{{name}}`` placeholder expands to the named query as a subquery.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_FOLDERS = ("plans/sql", "streaming/sql")


def _find_sql_files() -> dict[str, Traversable]:
    return {
        path.name.removesuffix(".sql"): path
        for folder in _SQL_FOLDERS
        for path in (files("firstbill") / folder).iterdir()
    }


def names() -> set[str]:
    return set(_find_sql_files())


def load_specification(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_specification(match[1])})", sql
    )
