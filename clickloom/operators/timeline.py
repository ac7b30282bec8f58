"""Merge the training, test and supplement logs into one timeline so features are computed over all traffic.

The test log covers a few sessions a day; the supplement covers the whole day, including those sessions.
To avoid double counting, test rows are used within each session's span (first to last test click) and
supplement rows provide context only outside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from clickloom.functions.clock import day_and_hour, local_date, session_number
from clickloom.operators.joins import lookup
from clickloom.operators.running import with_row_numbers
from clickloom.schema import (
    LABEL,
    LOCAL_ZONE,
    LOG_POSITION,
    ROW_ID,
    SESSION_HOURS,
    SUBMISSION_ID,
    TIME,
)

ROLE = "role"
SESSION_KEYS = ("local_date", "session_no")


@dataclass(frozen=True)
class Sessions:
    """The daily scoring sessions, as (first, last) local hours, and the columns that identify a log row."""

    zone: str = LOCAL_ZONE
    hours: Sequence[tuple[int, int]] = SESSION_HOURS
    position: Sequence[str] = (LOG_POSITION,)

    def clicks_in_sessions(self, clicks: DataFrame) -> DataFrame:
        """Filter to clicks within session hours and add ``local_date`` and ``session_no``."""
        return self._with_session(clicks).filter(col("session_no").isNotNull())

    def spans(self, test: DataFrame) -> DataFrame:
        """Return the first and last test click timestamps for each date and session."""
        grouped = self.clicks_in_sessions(test).groupBy(*SESSION_KEYS)
        return grouped.agg(
            F.min(TIME).alias("span_start"), F.max(TIME).alias("span_end")
        )

    def with_span(self, clicks: DataFrame, test: DataFrame) -> DataFrame:
        """Join each click to the span of its date and session, if there is one.

        A span always lies within its session's hours, so an equi-join can replace a range join.
        """
        sessionized = self._with_session(clicks)
        return sessionized.transform(
            lookup(sessionized, self.spans(test), SESSION_KEYS, self.position)
        )

    def inside_spans(self, clicks: DataFrame, test: DataFrame) -> DataFrame:
        """Filter to clicks whose timestamp falls within a span (bounds inclusive)."""
        return self.with_span(clicks, test).filter(_in_span()).select(*clicks.columns)

    def outside_spans(self, clicks: DataFrame, test: DataFrame) -> DataFrame:
        """Filter to clicks with a non-null timestamp outside all spans."""
        timestamped = clicks.filter(col(TIME).isNotNull())
        return (
            self.with_span(timestamped, test)
            .filter(~_in_span())
            .select(*clicks.columns)
        )

    def stitch(self, test: DataFrame, supplement: DataFrame) -> DataFrame:
        """Union the in-session ``test`` rows with the supplement rows outside their spans, tagged ``context``."""
        test_clicks = tag_role(
            self.clicks_in_sessions(test).drop(*SESSION_KEYS), "test"
        )
        return test_clicks.unionByName(
            tag_role(self.outside_spans(supplement, test), "context")
        )

    def timeline(
        self, train: DataFrame, test: DataFrame, supplement: DataFrame
    ) -> DataFrame:
        """Return all traffic, with each row's role and its local day and hour."""
        merged = tag_role(train, "train").unionByName(self.stitch(test, supplement))
        return merged.withColumns(day_and_hour(col(TIME), self.zone))

    def with_row_ids(
        self, timeline: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        """Assign zero-based row ids: training rows first in log order, then the rest by timestamp."""
        is_not_train = col(ROLE) != "train"
        order = [
            is_not_train,
            when(is_not_train, unix_micros(TIME)),
            *map(col, self.position),
        ]
        return with_row_numbers(timeline, ROW_ID, order, row_count=row_count)

    def _with_session(self, clicks: DataFrame) -> DataFrame:
        timestamp = col(TIME)
        return clicks.withColumns(
            {
                "local_date": local_date(timestamp, self.zone),
                "session_no": session_number(timestamp, self.zone, self.hours),
            }
        )


def tag_role(clicks: DataFrame, role: str) -> DataFrame:
    """Tag rows with their role; only ``train`` rows keep a label and only ``test`` rows keep a submission id."""
    label = col(LABEL) if role == "train" else lit(None).cast("boolean")
    submission_id = col(SUBMISSION_ID) if role == "test" else lit(None).cast("bigint")
    return clicks.withColumns(
        {ROLE: lit(role), LABEL: label, SUBMISSION_ID: submission_id}
    )


def filter_time_range(
    clicks: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Filter to clicks between ``start`` and ``end`` inclusive; either bound may be omitted."""
    if any(bound is not None and bound.tzinfo is None for bound in (start, end)):
        raise ValueError("time bounds must carry a time zone")
    clicks = clicks.filter(col(TIME).isNotNull())
    if start is not None:
        clicks = clicks.filter(col(TIME) >= start)
    return clicks if end is None else clicks.filter(col(TIME) <= end)


def _in_span() -> Column:
    return coalesce(col(TIME).between(col("span_start"), col("span_end")), lit(False))
