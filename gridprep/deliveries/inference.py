"""Schema inference for delivered CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
    zeroifnull,
)

from gridprep.catalog import Catalog
from gridprep.deliveries import FILE_KEY, records
from gridprep.functions.cells import (
    header_labels,
    is_blank,
    parse_integer,
    parse_number,
    split_cells,
)

# Ordered from narrowest to widest: each type accepts all values of the previous one.
TYPES = ["integer", "number", "string"]


def _infer_cell_type(cell: Column) -> Column:
    return (
        when(parse_integer(cell).isNotNull(), TYPES.index("integer"))
        .when(parse_number(cell).isNotNull(), TYPES.index("number"))
        .when(~is_blank(cell), TYPES.index("string"))
    )


def infer_schema(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Infer the narrowest type that fits every value in each column of each CSV file.

    Records whose column count differs from the header's are ignored, and a column with no values
    defaults to 'string'. Cells are aggregated per record width before the join with the headers,
    so raw lines are never shuffled.
    """
    csv_df = lines.filter(col("path").endswith(".csv"))
    join_keys = [*FILE_KEY, "width", "index"]

    def explode_cells(df: DataFrame, cells: Column) -> DataFrame:
        split_df = df.withColumn("cells", cells).withColumn("width", size("cells"))
        return split_df.select(
            *FILE_KEY, "width", posexplode("cells").alias("index", "cell")
        )

    labels_df = explode_cells(
        csv_df.filter(records.is_header()), header_labels(col("line"))
    )
    column_stats_df = (
        explode_cells(csv_df.filter(records.is_record()), split_cells(col("line")))
        .groupBy(*join_keys)
        .agg(
            F.max(_infer_cell_type(col("cell"))).alias("widest"),
            count_if(is_blank(col("cell"))).alias("n_null"),
        )
    )
    declared_types = records.lookup_by_path(
        catalog,
        lambda resource: {f.name: f.type for f in resource.fields},
        "map<string, string>",
    )
    return labels_df.join(column_stats_df, join_keys, "left").select(
        *FILE_KEY,
        (col("index").cast("long") + 1).alias("position"),
        col("cell").alias("field"),
        coalesce(get(lit(TYPES), "widest"), lit("string")).alias("type"),
        zeroifnull("n_null").alias("n_null"),
        try_element_at(declared_types, col("cell")).alias("declared_type"),
    )
