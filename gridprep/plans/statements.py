"""DuckDB reference queries for verifying job results on a small package.

Queries read stored tables through views of the same name. They may also use `raw_<resource>` and
`clean_<resource>`, which alias the measure column as `value`, and the views defined in `shared/`.
"""

import re
from functools import cache
from pathlib import Path

from gridprep.catalog import MODEL_CATALOG, FieldSpec, Resource
from gridprep.sources.stored import STANDALONE_TABLES, table_of

_PLANS_DIR = Path(__file__).parent
_SHARED_DIR = _PLANS_DIR / "shared"


def _build_key_expr(field: FieldSpec) -> str:
    name = field.column
    if field.type != "number":
        return name
    is_integer = f"abs({name}) < 2 ** 63 AND {name} = floor({name})"
    return f"CASE WHEN {is_integer} THEN try_cast({name} AS BIGINT) END AS {name}"


def _build_raw_view_sql(resource: Resource) -> str:
    keys = ", ".join(map(_build_key_expr, resource.keys))
    if resource.name not in STANDALONE_TABLES:
        return f"SELECT {keys}, value FROM {table_of(resource)} WHERE resource = '{resource.name}'"
    return f"SELECT {keys}, {resource.measure.column} AS value FROM {resource.name}"


def _build_clean_view_sql(resource: Resource) -> str:
    keys = ", ".join(resource.key_columns)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in resource.key_columns)
    return (
        f"SELECT {keys}, max(value) AS value FROM raw_{resource.name}"
        f" WHERE {keys_not_null} AND isfinite(value) GROUP BY ALL"
    )


def _in_long_form(layer: str, resource: Resource) -> str:
    key_text = " || '|' || ".join(f"{key}::VARCHAR" for key in resource.key_columns)
    name = resource.name
    return f"SELECT '{name}' AS resource, {key_text} AS key_text, * FROM {layer}_{name}"


@cache
def _get_view_definitions() -> dict[str, str]:
    resources = MODEL_CATALOG.measured()
    return {
        **{
            f"raw_{resource.name}": _build_raw_view_sql(resource)
            for resource in resources
        },
        **{
            f"clean_{resource.name}": _build_clean_view_sql(resource)
            for resource in resources
        },
        **{
            f"all_{layer}_rows": "\nUNION ALL BY NAME ".join(
                _in_long_form(layer, resource) for resource in resources
            )
            for layer in ("raw", "clean")
        },
        **{
            path.stem: path.read_text(encoding="utf-8")
            for path in _SHARED_DIR.glob("*.sql")
        },
    }


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the definitions of all views that `sql` depends on, in topological order."""
    dependencies: dict[str, str] = {}
    for token in dict.fromkeys(re.findall(r"\w+", sql)):
        if token in _get_view_definitions():
            dependencies |= _resolve_view_dependencies(
                _get_view_definitions()[token]
            ) | {token: _get_view_definitions()[token]}
    return dependencies


def build_standalone_query(sql: str) -> str:
    """Return the query with its view dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body}\n)"
        for name, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def get_all_statements() -> dict[str, str]:
    """Return a standalone query for each job that has a SQL file, keyed by job name."""
    paths = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _SHARED_DIR
    )
    return {
        path.stem: build_standalone_query(path.read_text(encoding="utf-8"))
        for path in paths
    }
