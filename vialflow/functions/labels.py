"""Age bands and symptom frequency labels used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Age bands with their inclusive upper bounds in completed years; the last band is open-ended.
AGE_BAND_LIMITS = {"0-10": 10, "10-20": 20, "20-40": 40, "40-60": 60}
OLDEST_BAND = "60+"
AGE_BANDS = (*AGE_BAND_LIMITS, OLDEST_BAND)

# Minimum proportion of recipients for a symptom to be labelled very common or common.
VERY_COMMON_THRESHOLD = 0.1
COMMON_THRESHOLD = 0.05
NOT_OBSERVED_LABEL = "-"


def age_band(age: Column) -> Column:
    """Map an age to its band. Negative ages fall in the youngest band; null ages return null."""
    band = when(age > max(AGE_BAND_LIMITS.values()), OLDEST_BAND)
    for label, upper_bound in AGE_BAND_LIMITS.items():
        band = band.when(age <= upper_bound, label)
    return band


def age_band_column(band: str) -> str:
    """Return the column name for an age band in a wide table, such as ``age_60_plus``."""
    return "age_" + band.replace("-", "_").replace("+", "_plus")


def frequency_label(proportion: Column) -> Column:
    """Map the proportion of recipients with a symptom to a package leaflet frequency category."""
    return (
        when(proportion >= VERY_COMMON_THRESHOLD, "very common")
        .when(proportion >= COMMON_THRESHOLD, "common")
        .when(proportion > 0, "rare")
        .otherwise(NOT_OBSERVED_LABEL)
    )
