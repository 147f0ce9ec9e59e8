"""Reference SQL definitions of the job outputs, for documentation and cross-checking in DuckDB.

Each definition is stored in a ``sql`` folder next to its job. A header line such as
``-- uses: stg_commits`` declares the other definitions it depends on. The queries are written for
readability and are not intended for large datasets.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Approximate and ML jobs have none."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    ctes = (
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = _read_sql(name).partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_DIRECTIVE).split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ] + [name]
