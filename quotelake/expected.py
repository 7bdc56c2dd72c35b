"""Reference DuckDB SQL that defines the expected output of each job.

The `.sql` files next to the jobs are test oracles and are not designed to scale. A
`-- uses: <file>` directive, optionally followed by `as <name>`, exposes the result of another
reference query as a CTE.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (\w+)(?: as (\w+))?$", re.MULTILINE)


def has_expected_sql(name: str) -> bool:
    """Return whether a job has reference SQL. Model-based and approximate jobs do not."""
    return name in _find_sql_files()


def build_expected_sql(name: str) -> str:
    """Build a single statement from `<name>.sql`, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})"
        for alias, sql in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for dependency, alias in _USES_PATTERN.findall(_read_sql(name)):
        ctes |= _resolve_dependencies(dependency) | {
            alias or dependency: _read_sql(dependency)
        }
    return ctes


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
