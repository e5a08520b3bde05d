"""Reference DuckDB SQL for the named queries, written for clarity rather than performance.

Each file in ``sql/`` is one SELECT, named for what it computes. It references input tables or other
files by name. A ``-- where A is B`` directive substitutes B for A in all of the file's
dependencies. The tests validate the Spark plans against these definitions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources import files

_SQL_DIR = files("barlab.plans") / "sql"
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- where (\w+) is (\w+)$", re.MULTILINE)


def exists(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_statement(name: str) -> str:
    """Return the named definition as one SQL statement that depends only on the input tables."""
    return _prepend_ctes(_read_sql(name), {})


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _prepend_ctes(sql: str, substitutions: Mapping[str, str]) -> str:
    ctes = _resolve_dependencies(
        sql, {**substitutions, **dict(_SUBSTITUTION_PATTERN.findall(sql))}
    )
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})\n" if ctes else sql


def _resolve_dependencies(sql: str, substitutions: Mapping[str, str]) -> dict[str, str]:
    """Return the definitions that ``sql`` depends on, keyed by name in topological order."""
    dependencies: dict[str, str] = {}
    for name in filter(exists, _TABLE_REF_PATTERN.findall(sql)):
        body = (
            f"SELECT * FROM {substitutions[name]}\n"
            if name in substitutions
            else _read_sql(name)
        )
        if _SUBSTITUTION_PATTERN.search(body):
            dependencies[name] = _prepend_ctes(body, substitutions)
        else:
            dependencies |= _resolve_dependencies(body, substitutions) | {name: body}
    return dependencies
