"""Key expressions, including for long-format rows whose key columns depend on `resource`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, when

from gridprep.catalog import Catalog

KEY_SEPARATOR = "|"


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def _resource_filters_by_key(catalog: Catalog) -> dict[tuple[str, ...], Column]:
    """Map each distinct tuple of key columns to a filter matching the resources that use it."""
    resources_by_key = catalog.grouped(lambda resource: tuple(resource.key_columns))
    return {
        keys: col("resource").isin(group.names)
        for keys, group in resources_by_key.items()
    }


def key_text(catalog: Catalog) -> Column:
    """Concatenate a row's key values in the order declared by its resource."""
    filters = _resource_filters_by_key(catalog).items()
    return coalesce(
        *(
            when(condition, concat_ws(KEY_SEPARATOR, *keys))
            for keys, condition in filters
        )
    )


def has_full_key(catalog: Catalog) -> Column:
    """Check that every key column of a row's resource is non-null."""
    filters = _resource_filters_by_key(catalog).items()
    return coalesce(
        *(when(condition, all_not_null(*keys)) for keys, condition in filters)
    )
