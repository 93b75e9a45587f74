"""Run ad hoc SQL queries against the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vialflow import defaults
from vialflow.operators import facts
from vialflow.schema import TABLES
from vialflow.sources.tables import Source, open_tables

DOSES_BY_COUNTRY_AND_MONTH = """
    WITH dose AS (
        SELECT DISTINCT held_on, station, patient_id FROM doses WHERE patient_id IS NOT NULL
    ),
    session_batch AS (
        SELECT held_on, station, min(batch_id) AS batch_id FROM sessions GROUP BY held_on, station
    ),
    session_country AS (
        SELECT s.held_on, s.station, m.country
        FROM session_batch s
        JOIN batches b ON b.batch_id = s.batch_id
        JOIN manufacturers m ON m.maker_id = b.maker_id
        WHERE b.type_id = :type AND m.country IS NOT NULL
    )
    SELECT country,
           trunc(held_on, 'month') AS month_start,
           count(*) AS dose_count,
           count(DISTINCT patient_id) AS patient_count
    FROM dose JOIN session_country USING (held_on, station)
    GROUP BY country, month_start
"""


def query_tables(
    spark: SparkSession,
    source: Source,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    sheet_names: bool = False,
) -> DataFrame:
    """Register each table as a temporary view of the same name and run a Spark SQL statement.

    Named parameter markers such as ``:type`` are bound to the values in ``parameters``, which are
    never parsed as SQL. With ``sheet_names``, views and columns use the workbook's sheet names
    and headers, and date strings are parsed, for compatibility with queries against that schema.
    """
    for name, df in open_tables(spark, source).items():
        if sheet_names:
            table = TABLES[name]
            headers = {column: header for header, column in table.headers.items()}
            sheet_df = facts.with_parsed_dates(df, table).withColumnsRenamed(headers)
            sheet_df.createOrReplaceTempView(table.sheet)
        else:
            df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))


def doses_by_country_and_month(
    spark: SparkSession, source: Source, type_id: str = defaults.MAIN_TYPES[0]
) -> DataFrame:
    """Count one product's doses by manufacturer country and month using Spark SQL.

    Returns ``country, month_start, dose_count, patient_count``.
    """
    return query_tables(spark, source, DOSES_BY_COUNTRY_AND_MONTH, {"type": type_id})
