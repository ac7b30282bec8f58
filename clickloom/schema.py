"""Column names, data types and constants for the click logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

TIME = "click_time"
LABEL = "is_attributed"
SUBMISSION_ID = "click_id"
LOG_POSITION = "log_pos"
ROW_ID = "row_id"

CATEGORY_TYPES = {
    "ip": "bigint",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "int",
}
CATEGORY_COLUMNS = tuple(CATEGORY_TYPES)
CLICK_TYPES = {**CATEGORY_TYPES, TIME: "timestamp"}
CLICK_COLUMNS = tuple(CLICK_TYPES)
BASE_FEATURES = (*CATEGORY_COLUMNS, "day", "hour")

# Maximum valid value of each integer column: uint32 for IDs, uint16 for category codes.
MAX_VALUES = {
    "ip": 4_294_967_295,
    "app": 65_535,
    "device": 65_535,
    "os": 65_535,
    "channel": 65_535,
    SUBMISSION_ID: 4_294_967_295,
}

# The users' time zone, and the first and last local hour of each daily scoring session.
LOCAL_ZONE = "Asia/Shanghai"
SESSION_HOURS = ((12, 14), (17, 19), (21, 23))

DEFAULT_SEED = 714


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select the expected columns from ``df``, raising ValueError if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected} but is {actual_types.get(name, 'missing')}"
        for name, expected in expected_types.items()
        if actual_types.get(name) != expected
    ]
    if errors:
        raise ValueError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*expected_types)
