"""Load the reference SQL specs that define each query's expected output, in DuckDB's dialect.

Each spec is in the `sql` folder next to its query's code. Specs favor clarity over scalability, and the tests compare
the Spark jobs against them. A `-- uses: a, b` line makes `a.sql` and `b.sql` available as CTEs.
`${a}` inlines that spec as a subquery, which reads whichever tables are in scope at that point.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_spec_names(*more_folders: Path) -> set[str]:
    """Return the names of all SQL specs."""
    return set(_files(*more_folders))


def load_sql_spec(name: str, *more_folders: Path) -> str:
    """Return the named spec as a single SQL statement with all dependencies resolved."""
    files = _files(*more_folders)
    statements: dict[str, str] = {}

    def add_spec(spec_name: str) -> None:
        sql = files[spec_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_spec(dependency)
        statements.setdefault(
            spec_name,
            _SUBQUERY_PATTERN.sub(
                lambda match: f"({load_sql_spec(match[1], *more_folders)})", sql
            ),
        )

    add_spec(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _files(*more_folders: Path) -> dict[str, Path]:
    return {
        file.stem: file
        for folder in (Path(__file__).parent, *more_folders)
        for file in folder.rglob("sql/*.sql")
    }
