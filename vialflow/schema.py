"""Schemas, keys and validation rules for the twelve vaccination programme tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

DEFAULT_MAX_CHARS = 100
RECEIVED_AT = "received_at"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """A table definition. Every column is required.

    Attributes:
        name: the table name.
        columns: column names and Spark types, in order.
        key: the primary key columns.
        sheet: the table's sheet name in workbooks.
        headers: header aliases, mapped to their column names.
        foreign_keys: foreign key columns, mapped to the tables they reference.
        must_exceed: exclusive lower bounds, by column.
        short_text: maximum lengths for columns with a limit below the default.
        typed_dates: date columns that arrive as manually entered strings.
        sort_by: sort columns within stored files, so date range filters can skip Parquet pages.
        stamped: whether raw rows include the ingestion timestamp ``received_at``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    sheet: str
    headers: Mapping[str, str]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    must_exceed: Mapping[str, int | date] = field(default_factory=dict)
    short_text: Mapping[str, int] = field(default_factory=dict)
    typed_dates: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    stamped: bool = False

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw input."""
        string_dates = dict.fromkeys(self.typed_dates, "string")
        timestamp_column = {RECEIVED_AT: "timestamp_ntz"} if self.stamped else {}
        return to_ddl({**self.columns, **string_dates, **timestamp_column})

    @property
    def non_key(self) -> list[str]:
        """The columns that are not part of the primary key."""
        return [name for name in self.columns if name not in self.key]

    @property
    def max_chars(self) -> dict[str, int]:
        """The maximum length of each string column, in code points."""
        return {
            name: self.short_text.get(name, DEFAULT_MAX_CHARS)
            for name, dtype in self.columns.items()
            if dtype == "string"
        }

    @property
    def columns_by_header(self) -> dict[str, str]:
        """A mapping of accepted headers, lowercased, to column names."""
        aliases = {header.lower(): name for header, name in self.headers.items()}
        return aliases | {name: name for name in self.columns}


VACCINE_TYPES = Table(
    name="vaccine_types",
    columns={
        "type_id": "string",
        "name": "string",
        "required_doses": "int",
        "temp_min": "int",
        "temp_max": "int",
    },
    key=("type_id",),
    sheet="VaccineType",
    headers={
        "ID": "type_id",
        "doses": "required_doses",
        "tempMin": "temp_min",
        "tempMax": "temp_max",
    },
    must_exceed={"required_doses": 0},
)

MANUFACTURERS = Table(
    name="manufacturers",
    columns={
        "maker_id": "string",
        "country": "string",
        "phone": "string",
        "type_id": "string",
    },
    key=("maker_id",),
    sheet="Manufacturer",
    headers={"ID": "maker_id", "vaccine": "type_id"},
    foreign_keys={"type_id": "vaccine_types"},
)

SYMPTOMS = Table(
    name="symptoms",
    columns={"symptom": "string", "criticality": "int"},
    key=("symptom",),
    sheet="Symptoms",
    headers={"name": "symptom"},
)

STATIONS = Table(
    name="stations",
    columns={"station": "string", "address": "string", "phone": "string"},
    key=("station",),
    sheet="VaccinationStations",
    headers={"name": "station"},
)

BATCHES = Table(
    name="batches",
    columns={
        "batch_id": "string",
        "amount": "int",
        "type_id": "string",
        "maker_id": "string",
        "made_on": "date",
        "expires_on": "date",
        "station": "string",
    },
    key=("batch_id",),
    sheet="VaccineBatch",
    headers={
        "batchID": "batch_id",
        "type": "type_id",
        "manufacturer": "maker_id",
        "manufDate": "made_on",
        "expiration": "expires_on",
        "location": "station",
    },
    foreign_keys={"type_id": "vaccine_types", "maker_id": "manufacturers"},
    must_exceed={"made_on": date(2019, 12, 31)},
)

STAFF = Table(
    name="staff",
    columns={
        "staff_id": "string",
        "name": "string",
        "born_on": "date",
        "phone": "string",
        "role": "string",
        "vaccinated": "int",
        "home_station": "string",
    },
    key=("staff_id",),
    sheet="StaffMembers",
    headers={
        "ssn": "staff_id",
        "birthday": "born_on",
        "vaccinationStatus": "vaccinated",
        "hospital": "home_station",
    },
    foreign_keys={"home_station": "stations"},
)

PATIENTS = Table(
    name="patients",
    columns={
        "patient_id": "string",
        "name": "string",
        "born_on": "date",
        "gender": "string",
    },
    key=("patient_id",),
    sheet="Patients",
    headers={"ssNo": "patient_id", "birthday": "born_on"},
    short_text={"gender": 5},
)

SHIFTS = Table(
    name="shifts",
    columns={"station": "string", "weekday": "string", "staff_id": "string"},
    key=("weekday", "staff_id"),
    sheet="Shifts",
    headers={"worker": "staff_id"},
    foreign_keys={"staff_id": "staff"},
)

SESSIONS = Table(
    name="sessions",
    columns={"held_on": "date", "station": "string", "batch_id": "string"},
    key=("held_on", "station"),
    sheet="Vaccinations",
    headers={"date": "held_on", "location": "station", "batchID": "batch_id"},
    foreign_keys={"batch_id": "batches"},
    sort_by=("held_on",),
)

TRANSPORTS = Table(
    name="transports",
    columns={
        "batch_id": "string",
        "to_station": "string",
        "from_station": "string",
        "arrived_on": "date",
        "departed_on": "date",
    },
    key=("batch_id", "to_station", "from_station", "departed_on"),
    sheet="TransportationLog",
    headers={
        "batchID": "batch_id",
        "arrival": "to_station",
        "departure": "from_station",
        "dateArr": "arrived_on",
        "dateDep": "departed_on",
    },
    sort_by=("departed_on",),
    stamped=True,
)

DOSES = Table(
    name="doses",
    columns={"held_on": "date", "station": "string", "patient_id": "string"},
    key=("held_on", "station", "patient_id"),
    sheet="VaccinePatients",
    headers={"date": "held_on", "location": "station", "patientSsNo": "patient_id"},
    sort_by=("held_on",),
    stamped=True,
)

DIAGNOSES = Table(
    name="diagnoses",
    columns={"patient_id": "string", "symptom": "string", "diagnosed_on": "date"},
    key=("patient_id", "symptom", "diagnosed_on"),
    sheet="Diagnosis",
    headers={"patient": "patient_id", "date": "diagnosed_on"},
    typed_dates=("diagnosed_on",),
    sort_by=("diagnosed_on",),
    stamped=True,
)

# Dependency order: each table follows the tables its foreign keys reference.
TABLES = {
    table.name: table
    for table in (
        VACCINE_TYPES,
        MANUFACTURERS,
        SYMPTOMS,
        STATIONS,
        BATCHES,
        STAFF,
        PATIENTS,
        SHIFTS,
        SESSIONS,
        TRANSPORTS,
        DOSES,
        DIAGNOSES,
    )
}

# Maps accepted sheet names, lowercased, to table names.
TABLES_BY_SHEET = {
    title.lower(): table.name
    for table in TABLES.values()
    for title in (table.name, table.sheet)
}
