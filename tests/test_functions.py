from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from vialflow.functions.dates import (
    age_in_years,
    date_label,
    parse_free_text_date,
    weekday_name,
)
from vialflow.functions.labels import age_band, frequency_label
from vialflow.functions.values import normalise_person_name
from vialflow.runtime import create_literal_df

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, dtype):
    df = create_literal_df(spark, [(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", expression).collect())


def test_parses_free_text_dates_in_all_supported_formats(spark):
    date_strings = [
        "2021-02-03",
        " 2021-2-3 ",
        "2021-02-03 23:59:59",
        "2021-2-3 0:0:0",
        "2021.2.3",
    ]
    expected = dict.fromkeys([*date_strings, "02/03/2021"], date(2021, 2, 3))
    expected |= {"13/2/2021": date(2021, 2, 13), "2020-2-29": date(2020, 2, 29)}
    assert (
        evaluate(spark, parse_free_text_date("value"), expected, "string") == expected
    )


def test_invalid_dates_parse_to_null(spark):
    # Synthetic, deliberately malformed dates.
    invalid = [
        "44237",
        "2021",
        "2021-02",
        "",
        "unknown",
        None,
        "21-02-03",
        "12021-02-03",
    ]
    invalid += [
        "2021-02-29",
        "13/13/2021",
        "0/1/2021",
        "2/30/2021",
        "2021-002-03",
        "2021.2-3",
    ]
    invalid += ["0000-01-01"]
    invalid += [
        "2021-02-03 24:00:00",
        "2021-02-03 1:60:00",
        "2021-02-03 1:00",
        "2021-02-03T01:00:00",
    ]
    invalid += [
        "2021-02-03\n",
        "\t2021-02-03",
        "2021.2.3 1:00:00",
        "٢٠٢١-02-03",
        "+2021-02-03",
    ]
    assert evaluate(
        spark, parse_free_text_date("value"), invalid, "string"
    ) == dict.fromkeys(invalid)


def test_supports_custom_date_formats(spark):
    parsed = evaluate(
        spark, parse_free_text_date("value", ["MMM d yyyy"]), ["Feb 3 2021"], "string"
    )
    assert parsed == {"Feb 3 2021": date(2021, 2, 3)}


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 32)), min_size=40))
def test_free_text_dates_match_first_valid_strptime_format(spark, fields):
    def parse_with_strptime(text):
        for fmt in ("%Y-%m-%d", "%Y.%m.%d", "%m/%d/%Y", "%d/%m/%Y"):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                continue
        return None

    templates = ("2020-{}-{:02}", "2021.{}.{}", "{:02}/{}/2021")
    expected = {
        text: parse_with_strptime(text)
        for text in (t.format(*f) for t in templates for f in fields)
    }
    assert (
        evaluate(spark, parse_free_text_date("value"), expected, "string") == expected
    )


def test_age_increments_on_birthday(spark):
    expected = {
        date(2010, 6, 1): 11,
        date(2010, 6, 2): 10,
        date(2021, 6, 2): -1,
        None: None,
    }
    assert (
        evaluate(spark, age_in_years("value", date(2021, 6, 1)), expected, "date")
        == expected
    )


def test_leap_day_birthday_falls_on_28_february_only_in_non_leap_years(spark):
    born_on = date(2000, 2, 29)
    ages = {date(2021, 2, 27): 20, date(2021, 2, 28): 21, date(2020, 2, 28): 19}
    for as_of, age in ages.items():
        assert evaluate(spark, age_in_years("value", as_of), [born_on], "date") == {
            born_on: age
        }


def test_age_bands_include_their_upper_bound(spark):
    expected = {
        -3: "0-10",
        10: "0-10",
        11: "10-20",
        20: "10-20",
        21: "20-40",
        40: "20-40",
    }
    expected |= {41: "40-60", 60: "40-60", 61: "60+", None: None}
    assert evaluate(spark, age_band(col("value")), expected, "int") == expected


def test_frequency_labels_include_their_lower_bound(spark):
    expected = {
        0.1: "very common",
        0.099: "common",
        0.05: "common",
        0.049: "rare",
        0.0: "-",
    }
    assert (
        evaluate(spark, frequency_label(col("value")), expected, "double") == expected
    )


def test_weekday_names_and_labels(spark):
    monday = date(2021, 5, 10)
    expression = array(weekday_name("value"), date_label("value"))
    assert evaluate(spark, expression, [monday], "date") == {
        monday: ["Monday", "10-05-21"]
    }


def test_name_normalisation_preserves_accents_and_tabs(spark):
    expected = {"  ÄNN   Lée ": "änn lée", "Ann\tLee": "ann\tlee", "  ": ""}
    assert (
        evaluate(spark, normalise_person_name("value"), expected, "string") == expected
    )
