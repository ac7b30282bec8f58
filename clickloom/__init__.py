"""Feature engineering and download prediction for large-scale click logs on Apache Spark."""

from clickloom.operators.definitions import (
    ClickGap,
    CustomFeature,
    GroupAggregate,
    PythonReducer,
    Reducer,
    RollingAggregate,
    SpectralSpread,
)
from clickloom.operators.event_log import EventLog
from clickloom.operators.features import add_features
from clickloom.runtime import build_session

__all__ = [
    "ClickGap",
    "CustomFeature",
    "EventLog",
    "GroupAggregate",
    "PythonReducer",
    "Reducer",
    "RollingAggregate",
    "SpectralSpread",
    "add_features",
    "build_session",
]
