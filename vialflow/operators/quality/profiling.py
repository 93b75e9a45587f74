"""Column statistics for reconciling loaded tables with their source sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from vialflow.operators.stacking import union_all
from vialflow.runtime import create_literal_df
from vialflow.schema import TABLES
from vialflow.sources.tables import Source, open_tables

COLUMN_KEY = ["table_name", "column_name"]


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the completeness and cardinality of every declared column, cast to string.

    Returns ``table_name, column_name, filled, distinct_values, total_chars``.
    """
    tables = open_tables(spark, source)
    unpivoted = union_all(
        tables[name]
        .select(
            lit(name).alias("table_name"),
            *(col(c).cast("string") for c in table.columns)
        )
        .unpivot("table_name", list(table.columns), "column_name", "value")
        for name, table in TABLES.items()
    )
    column_stats = (
        unpivoted.filter(col("value").isNotNull())
        .groupBy(*COLUMN_KEY, "value")
        .agg(count("*").alias("cells"))
        .groupBy(COLUMN_KEY)
        .agg(
            F.sum("cells").alias("filled"),
            count("*").alias("distinct_values"),
            F.sum(length("value") * col("cells")).alias("total_chars"),
        )
    )
    return fill_missing_column_counts(column_stats)


def fill_missing_column_counts(counts: DataFrame) -> DataFrame:
    """Add a zero-filled row for each declared table column that is missing from ``counts``."""
    declared_columns = create_literal_df(
        counts.sparkSession,
        [(name, column) for name, table in TABLES.items() for column in table.columns],
        "table_name string, column_name string",
    )
    return counts.join(declared_columns, COLUMN_KEY, "right").fillna(0)
