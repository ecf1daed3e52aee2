"""Reference DuckDB SQL for queries, stored beside their code for documentation and testing.

No job runs these statements. A ``${name}`` placeholder expands to the statement of that name.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(_find_sql_files())


def read_statement(name: str) -> str:
    """Return the SQL for the query ``name``. It expects views named after the source tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: read_statement(ref) for ref in template.get_identifiers()}
    )
