"""Reference DuckDB queries that define the expected plan results.

`sql/NAME.sql` corresponds to the plan of the same name and may use the CTEs in `sql/_common.sql`.
The queries favour clarity over performance; the tests compare their results with the plans'.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names_with_sql() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def expected_sql(name: str) -> str:
    """Return a plan's reference query, which expects views named after the dataset's tables."""
    ctes, query = (
        (_SQL_DIR / f"{stem}.sql").read_text("utf-8") for stem in ("_common", name)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
