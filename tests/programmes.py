"""Two small vaccination programme datasets. All people, IDs and phone numbers are synthetic."""

import random
from datetime import date, datetime, timedelta

from vialflow import defaults

FIXED_TIMESTAMP = datetime(2021, 6, 1, 12)
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def day(month_and_day):
    """Parse ``MM-DD`` as a date in 2021, e.g. ``day("05-10")``."""
    return date.fromisoformat(f"2021-{month_and_day}")


def make_clean_dataset():
    """Return a dataset that passes all validation rules and is small enough to verify by hand."""
    manufactured_on = day("01-01")
    expires_on = day("12-31")
    return {
        "vaccine_types": [
            ("V01", "Alpha", 2, 2, 8),
            ("V02", "Beta", 2, -25, -15),
            ("V03", "Gamma", 1, -80, -60),
        ],
        "manufacturers": [
            ("M1", "FI", "201", "V01"),
            ("M2", "SE", "202", "V02"),
            ("M3", "NO", "203", "V03"),
        ],
        "symptoms": [("anaphylaxis", 1), ("fever", 0), ("headache", 0), ("rash", 0)],
        "stations": [
            ("North", "1 North Rd", "101"),
            ("South", "1 South Rd", "102"),
            ("East", "1 East Rd", "103"),
        ],
        "batches": [
            ("B1", 10, "V01", "M1", manufactured_on, expires_on, "North"),
            ("B2", 20, "V02", "M2", manufactured_on, expires_on, "South"),
            ("B3", 5, "V03", "M3", manufactured_on, expires_on, "East"),
            ("B4", 30, "V01", "M1", manufactured_on, expires_on, "North"),
            ("B5", 40, "V02", "M2", manufactured_on, expires_on, "South"),
        ],
        "staff": [
            ("W1", "Worker 1", date(1980, 1, 1), "301", "nurse", 1, "North"),
            ("W2", "Worker 2", date(1980, 1, 2), "302", "doctor", 1, "North"),
            ("W3", "Worker 3", date(1980, 1, 3), "303", "doctor", 0, "South"),
            ("W4", "Worker 4", date(1980, 1, 4), "304", "nurse", 0, "East"),
        ],
        "patients": [
            ("P1", "Patient 1", date(1950, 1, 1), "F"),
            ("P2", "Patient 2", date(1981, 6, 1), "M"),
            ("P3", "Patient 3", date(2000, 2, 29), "F"),
            ("P4", "Patient 4", date(2010, 6, 2), "M"),
            ("P5", "Patient 5", date(1961, 6, 1), "O"),
            ("P6", "Patient 6", date(2001, 6, 1), "F"),
        ],
        "shifts": [
            ("North", "Monday", "W1"),
            ("South", "Wednesday", "W1"),
            ("North", "Saturday", "W1"),
            ("North", "Monday", "W2"),
            ("North", "Wednesday", "W2"),
            ("South", "Monday", "W3"),
            ("East", "Monday", "W4"),
        ],
        "sessions": [
            (day("03-01"), "North", "B1"),
            (day("03-01"), "South", "B2"),
            (day("05-05"), "South", "B1"),
            (day("05-10"), "North", "B1"),
            (day("05-10"), "South", "B3"),
            (day("05-15"), "North", "B2"),
            (day("05-20"), "East", "B5"),
        ],
        "transports": [
            ("B1", "South", "East", day("01-10"), day("01-09"), FIXED_TIMESTAMP),
            ("B1", "North", "South", day("02-01"), day("01-31"), FIXED_TIMESTAMP),
            ("B2", "East", "North", day("02-03"), day("02-02"), FIXED_TIMESTAMP),
            ("B3", "East", "North", day("02-05"), day("02-04"), FIXED_TIMESTAMP),
            ("B3", "South", "North", day("02-05"), day("02-04"), FIXED_TIMESTAMP),
        ],
        "doses": [
            (day("03-01"), "North", "P1", FIXED_TIMESTAMP),
            (day("03-01"), "South", "P2", FIXED_TIMESTAMP),
            (day("03-01"), "North", "P3", FIXED_TIMESTAMP),
            (day("05-05"), "South", "P3", FIXED_TIMESTAMP),
            (day("05-10"), "North", "P1", FIXED_TIMESTAMP),
            (day("05-10"), "South", "P5", FIXED_TIMESTAMP),
            (day("05-15"), "North", "P3", FIXED_TIMESTAMP),
            (day("05-15"), "North", "P6", FIXED_TIMESTAMP),
        ],
        "diagnoses": [
            ("P1", "fever", "2021-03-01", FIXED_TIMESTAMP),
            ("P1", "fever", "2021.3.4", FIXED_TIMESTAMP),
            ("P1", "anaphylaxis", "2021-05-10", FIXED_TIMESTAMP),
            ("P2", "headache", "2/1/2021", FIXED_TIMESTAMP),
            ("P2", "itch", "2021-03-02", FIXED_TIMESTAMP),
            ("P3", "anaphylaxis", "2021-05-11 8:30:00", FIXED_TIMESTAMP),
            ("P4", "fever", "2021-04-01", FIXED_TIMESTAMP),
            ("P5", "fever", "2021-05-10", FIXED_TIMESTAMP),
            ("P6", "headache", "16/5/2021", FIXED_TIMESTAMP),
        ],
    }


def make_dirty_dataset(seed=1):
    """Generate random low-cardinality rows so that ties, duplicates, nulls and orphans all occur.

    Strings deliberately include empty, padded and overlong values, and non-BMP characters.
    """
    rng = random.Random(seed)

    def sample_or_null(values):
        return None if rng.random() < 0.04 else rng.choice(values)

    def make_dimension(keys, *domains):
        return [(key, *map(sample_or_null, domains)) for key in keys]

    def make_events(count, *domains):
        rows = [tuple(map(sample_or_null, domains)) for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def add_timestamps(rows):
        start = datetime(2021, 4, 1)
        return [(*row, start + timedelta(hours=36 * rng.randrange(60))) for row in rows]

    stations = [
        defaults.DEPOT,
        "North",
        "South",
        "East",
        "West",
        "",
        "ﬁeld",
        "🚑 van",
        "s" * 101,
    ]
    station_refs = stations + ["north", "North ", "Nowhere"]
    type_ids = ["V01", "V02", "V03", "V04", "V05"]
    type_refs = type_ids + type_ids[:3] * 3 + ["v01"]
    manufacturers = ["M1", "M2", "M3", "M4"]
    symptoms = ["fever", "rash", "shock", "clot", "ache", ""]
    batches = [f"B{number}" for number in range(40)] + ["B1 ", "ﬁ", "🧪"]
    workers = [defaults.TRACED_WORKER] + [f"W{number}" for number in range(45)]
    patients = workers[:12] + [f"P{number}" for number in range(130)] + [""]
    patient_refs = patients + ["unidentified"] * 8 + ["P1"] * 8
    names = [
        "Ann Lee",
        "ann  lee ",
        "Anne Lee",
        "Ann Lée",
        "An Lee",
        "Ann Lee🙂",
        "nAn Lee",
    ]
    names += ["Bo", "B", "O", "", "  ", "n" * 101, "n" * 102]
    birthdays = [
        date(year, 6, number) for year in (1960, 1980, 2000, 2010) for number in (1, 2)
    ]
    birthdays += [date(1900, 1, 1), date(2000, 2, 29), date(2040, 1, 1)]
    dates = [day("05-01") + timedelta(days=offset) for offset in range(18)]
    dates += [
        day(text)
        for text in ("03-01", "04-19", "04-20", "06-01", "10-04", "10-31", "11-01")
    ]
    dates += [date(2020, 12, 30), date(2022, 1, 2)]
    formats = [
        "%Y-%m-%d",
        " %Y-%m-%d ",
        "%Y-%m-%d 7:05:00",
        "%Y.%m.%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
    ]
    date_strings = [event_date.strftime(fmt) for event_date in dates for fmt in formats]
    date_strings += ["44237", "2021-02-29", "unknown", "", "2021-05-10 24:00:00"] * 2
    home_stations = stations[:4] + ["north"]
    roles = ["nurse", "doctor", "doctor", "Doctor"]

    transports = []
    for batch, dest, origin, departed_on in make_events(
        130, batches + ["lost"], station_refs, station_refs, dates
    ):
        for _ in range(rng.choice([1, 1, 2])):
            arrived_on = sample_or_null(
                [
                    (departed_on or dates[0])
                    + timedelta(days=rng.choice([-1, 0, 1, 1, 2, 5]))
                ]
            )
            transports.append((batch, dest, origin, arrived_on, departed_on))
    transports += [
        ("B2", dest, "North", day("11-03"), day("11-02")) for dest in stations
    ]
    multi_station_shifts = [
        (station, weekday, "W1") for station in stations[:4] for weekday in WEEKDAYS[:4]
    ]
    multi_station_shifts += [
        (station, weekday, "W2")
        for station in stations[3:]
        for weekday in WEEKDAYS[2:5]
    ]
    traced_worker_shifts = [
        ("North", "Wednesday", workers[0]),
        ("South", "Monday", workers[0]),
    ]

    return {
        "vaccine_types": [
            (key, "Product", required_doses, -20, 8)
            for key, required_doses in zip(type_ids, [2, 2, 1, None, 0])
        ],
        "manufacturers": make_dimension(
            manufacturers, ["FI", "SE"], ["200"], type_refs
        ),
        "symptoms": list(zip(symptoms, [0, 0, 1, 1, None, 2])),
        "stations": make_dimension(stations, ["1 Main Rd", "🏥" * 100], ["100", ""]),
        "batches": make_dimension(
            batches,
            [0, 3, 10, 25, 400, 2_000_000_000, -5],
            type_refs,
            manufacturers * 3 + ["M9"],
            [date(2019, 12, 31), date(2020, 1, 1), day("01-01"), day("02-01")],
            dates + [day("12-31")] * 15,
            station_refs,
        ),
        "staff": make_dimension(
            workers, names, birthdays, ["300"], roles, [0, 1], home_stations
        ),
        "patients": make_dimension(
            patients, names, birthdays, ["F", "F", "M", "M", "O", "f", "female"]
        ),
        "shifts": make_events(
            110,
            station_refs[:4] + station_refs,
            WEEKDAYS + ["Monday", "Mon"],
            workers + ["temp"],
        )
        + multi_station_shifts
        + traced_worker_shifts,
        "sessions": make_events(
            330, dates, station_refs, batches[:-6] + batches[-3:] + ["lost"]
        )
        + [(day("07-07"), "North", "B0"), (day("07-07"), "South", "B3")],
        "transports": add_timestamps(transports),
        "doses": add_timestamps(
            make_events(420, dates + [day("07-07")] * 3, station_refs, patient_refs)
        ),
        "diagnoses": add_timestamps(
            make_events(520, patient_refs, symptoms + ["itch", "x" * 101], date_strings)
        ),
    }
