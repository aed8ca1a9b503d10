"""Column names and schemas of the flight tables."""

from collections.abc import Mapping

# Delay causes and the columns that hold their minutes, in order of precedence.
CAUSE_COLUMNS = {
    "Carrier": "delay_due_carrier",
    "Weather": "delay_due_weather",
    "NAS": "delay_due_nas",
    "Security": "delay_due_security",
    "Late Aircraft": "delay_due_late_aircraft",
}
NO_CAUSE = "No Delay"

# Rows with a null in any of these columns are excluded from the clean layer.
REQUIRED_COLUMNS = ("dep_delay", "arr_delay", "origin", "dest", "airline_code")

# Columns added during cleaning.
LABEL_COLUMNS = ("is_delayed", "delay_cause")

ROUTE_KEYS = ("origin", "dest")

FLIGHT_COLUMNS = {
    "fl_date": "date",
    "airline_code": "string",
    "origin": "string",
    "dest": "string",
    "crs_dep_time": "int",
    "dep_delay": "double",
    "arr_delay": "double",
    "distance": "double",
    **dict.fromkeys(CAUSE_COLUMNS.values(), "double"),
}

TABLE_SCHEMAS = {
    "flights": {
        "flight_id": "bigint",
        **FLIGHT_COLUMNS,
        "fl_number": "int",
        "tail_num": "string",
        "crs_elapsed_time": "double",
        "cancelled": "boolean",
        "diverted": "boolean",
        "remarks": "string",
    },
    "flight_feed": {
        "message_id": "bigint",
        "flight_id": "bigint",
        "revision": "int",
        "received_at": "timestamp_ltz",
        "withdrawn": "boolean",
        **FLIGHT_COLUMNS,
    },
    "planned_flights": {
        "plan_id": "bigint",
        "fl_date": "date",
        "airline_code": "string",
        "origin": "string",
        "dest": "string",
        "crs_dep_time": "int",
        "distance": "double",
        "fl_number": "int",
    },
    "flight_csv_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "file_name": "string",
        "line": "string",
    },
    "airports": {
        "airport_code": "string",
        "airport_name": "string",
        "region_name": "string",
    },
    "airlines": {"airline_code": "string", "airline_name": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
