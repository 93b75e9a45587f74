"""Union helpers for reporting on multiple tables in a single job."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from vialflow.runtime import create_literal_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each DataFrame's name in ``label_col`` and its ``row_count``, which is 0 if empty."""
    ones = union_all(
        df.select(lit(name).alias(label_col), lit(1).alias("row_count"))
        for name, df in dfs.items()
    )
    schema = f"{label_col} string, row_count int"
    zeros = create_literal_df(ones.sparkSession, [(name, 0) for name in dfs], schema)
    return (
        ones.unionByName(zeros)
        .groupBy(label_col)
        .agg(F.sum("row_count").alias("row_count"))
    )
