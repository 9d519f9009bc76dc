"""Loader for the reference SQL files that define each query's expected result."""

import re
from collections.abc import Sequence
from pathlib import Path

_INNERMOST_INCLUDE_PATTERN = re.compile(
    r"\{\{(\w+)(\((?:(?!\{\{).)*?\))?\}\}", re.DOTALL
)


def sql_files(folders: Sequence[Path] = ()) -> dict[str, Path]:
    """Return the paths of all SQL files under this package and ``folders``, keyed by file stem."""
    return {
        file.stem: file
        for root in (Path(__file__).parent, *folders)
        for file in root.rglob("*.sql")
    }


def read_sql(name: str, folders: Sequence[Path] = ()) -> str:
    """Read the DuckDB statement ``<name>.sql`` from :func:`sql_files` and expand its includes.

    ``{{other}}`` expands to the contents of ``other.sql``. ``{{other(x)}}`` also substitutes ``x``
    for ``$1`` in the included text.
    """
    files = sql_files(folders)

    def read_template(stem: str) -> str:
        return re.sub(
            r"(?m)^--.*\n", "", files[stem].read_text(encoding="utf-8")
        ).strip()

    def expand_include(match: re.Match) -> str:
        return "(" + read_template(match[1]).replace("$1", match[2] or "") + ")"

    sql, num_replacements = read_template(name), 1
    while num_replacements:
        sql, num_replacements = _INNERMOST_INCLUDE_PATTERN.subn(expand_include, sql)
    return sql
