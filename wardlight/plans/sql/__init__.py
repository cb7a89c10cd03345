"""The results of the jobs, stated a second time in DuckDB's SQL so that tests can compare the two.

There is a folder for each module of jobs, and ``shared`` for common steps. Each file holds one
query and is named for what it computes. It reads the tables as views, and other queries by their
names. Those it lists in a line ``-- uses: first, second``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """The names of all queries."""
    return set(_SQL_FILES)


def build_statement(name: str) -> str:
    """One self-contained statement: the named query, preceded by all that it uses."""
    parts = (
        f"{step} AS (\n{text})"
        for step, text in _resolve_query_dependencies(name).items()
    )
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"


def _resolve_query_dependencies(name: str) -> dict[str, str]:
    """The texts of a query and of those that it builds on, each after the ones that it uses."""
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    steps = {}
    for line in _USES_PATTERN.findall(text):
        for used in line.split(", "):
            steps |= _resolve_query_dependencies(used)
    return steps | {name: text}
