"""Date helpers and year filters. Filters use plain comparisons for Parquet predicate pushdown."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_seconds

from tradeflow.columns import EDITION, YEAR
from tradeflow.study import EDITION_WINDOWS, EditionWindow, Period

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY))


def in_period(period: Period) -> Column:
    """Match rows whose year is within ``period``, inclusive."""
    return col(YEAR).between(period.first, period.last)


def in_series(windows: Sequence[EditionWindow] = EDITION_WINDOWS) -> Column:
    """Match rows whose edition and year fall in one of the edition windows."""
    validate_windows(windows)
    edition, year = col(EDITION), col(YEAR)

    def matches_window(window: EditionWindow) -> Column:
        first, last = window.first, window.last
        in_year_range = year <= last if first is None else year.between(first, last)
        return in_year_range & (edition == window.edition)

    return reduce(operator.or_, map(matches_window, windows))


def validate_windows(windows: Sequence[EditionWindow]) -> None:
    """Raise a ``ValueError`` if ``windows`` is empty or any two windows overlap."""
    if not windows:
        raise ValueError("a series needs at least one edition window")
    for earlier, later in pairwise(sorted(windows, key=lambda window: window.last)):
        if later.first is None or later.first <= earlier.last:
            raise ValueError(
                f"the windows of {earlier.edition} and {later.edition} overlap, "
                "so their common years would be counted twice"
            )
