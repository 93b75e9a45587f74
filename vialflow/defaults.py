"""Default parameter values for the reports."""

from datetime import date

DUTY_DATE = date(2021, 5, 10)
ROLE = "doctor"
WEEKDAY = "Wednesday"

CRITICAL_AFTER = date(2021, 5, 10)
REACTION_DAYS = 7
TOP_SYMPTOMS = 3
GENDERS = ("F", "M")
MAIN_TYPES = ("V01", "V02", "V03")

AS_OF = date(2021, 6, 1)
STOCKTAKE_DATE = date(2021, 11, 1)
PLANNING_DAYS = 14
DEMAND_HISTORY_DAYS = 28
DEPOT = "Central Depot"

# Synthetic personal ID; pass the actual worker's ID for real contact tracing.
TRACED_WORKER = "840229-NVQP5P"
TRACE_START = date(2021, 5, 5)
TRACE_END = date(2021, 5, 15)

TRAIN_BEFORE = date(2021, 5, 1)
STARTED_BEFORE = date(2021, 7, 1)
