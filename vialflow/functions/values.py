"""Column expressions for validating and normalising values."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    lower,
    regexp_replace,
    struct,
    to_json,
    trim,
    try_element_at,
    when,
    zeroifnull,
)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. Nulls count as false; an empty input returns false."""
    return reduce(operator.or_, conditions, lit(False)).eqNullSafe(True)


def count_not_null(columns: Iterable[str]) -> Column:
    """Count each row's non-null values across the given columns."""
    return reduce(operator.add, (col(name).isNotNull().cast("int") for name in columns))


def sum_where(value: Column | str, condition: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    value_col = col(value) if isinstance(value, str) else value
    return zeroifnull(F.sum(when(condition, value_col)))


def normalise_person_name(name: Column | str) -> Column:
    """Lowercase and trim a person's name and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")


def normalise_name(name: Column | str) -> Column:
    """Lowercase a sheet title or header and strip leading and trailing whitespace."""
    return lower(regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def map_value(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a value in a small static mapping, returning null if it is not found."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string,string>"), value
    )


def row_to_json(columns: Iterable[str]) -> Column:
    """Serialise a row to JSON, keeping nulls, so rows with different schemas can share a report."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
