"""Reference queries that define each job's expected output in DuckDB SQL.

Each package has one file per job in its `sql` folder, and `sql/shared.sql` holds the shared CTEs.
The queries are written for clarity rather than scale; the tests compare job output against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query` so that it depends only on the input tables."""
    shared_ctes = (_PACKAGE_DIR / "sql" / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def sql_definitions() -> dict[str, str]:
    """Return the self-contained reference query for each job that has one, keyed by job name."""
    paths = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8")) for path in paths
    }
