"""Technology subset membership and attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, trim, when

from gridprep.catalog import MODEL_CATALOG
from gridprep.functions.numbers import finite_or_null

SUBSETS = tuple(MODEL_CATALOG["tech_subsets"].labels[1:])
# Subset flag values treated as false, after trimming and lower-casing.
FALSE_VALUES = ("", "0", "false", "n", "no")
ATTRIBUTES = tuple(
    r.name for r in MODEL_CATALOG.measured() if r.key_columns == ["tech"]
)


def tech_membership(
    tech_subsets: DataFrame,
    subsets: Sequence[str] = SUBSETS,
    false_values: Sequence[str] = FALSE_VALUES,
) -> DataFrame:
    """Return the distinct (tech, subset) pairs with any non-null flag not in `false_values`."""
    flags = tech_subsets.select(
        "tech", *(col(name.lower()).alias(name) for name in subsets)
    )
    return (
        flags.filter("tech IS NOT NULL")
        .unpivot("tech", list(subsets), "subset", "flag")
        .filter(~lower(trim("flag")).isin(*false_values))
        .select("tech", "subset")
        .distinct()
    )


def tech_attributes(
    parameters: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Pivot raw (resource, tech, value) rows to one row per technology and a column per attribute."""
    resource = col("resource")
    value = finite_or_null(col("value"))
    return (
        parameters.filter(resource.isin(*attributes) & isnotnull("tech"))
        .groupBy("tech")
        .agg(*(F.max(when(resource == attr, value)).alias(attr) for attr in attributes))
    )
