"""Predicates and expressions on a flow's channel: domestic, direct export or re-export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tradeflow.columns import CHANNEL

# Channel values in a release, and the substring shared by all foreign channels.
DOMESTIC = "domestic"
DIRECT = "foreign step 1"
INDIRECT = "foreign step 2"
FOREIGN = "foreign"


def is_domestic() -> Column:
    """Match flows consumed in their source country."""
    return col(CHANNEL) == DOMESTIC


def is_foreign() -> Column:
    """Match flows that crossed a border, in any number of steps."""
    return col(CHANNEL).contains(FOREIGN)


def is_reexport() -> Column:
    """Match flows that reached the consumer through an intermediary."""
    return col(CHANNEL) == INDIRECT


def is_traded() -> Column:
    """Match non-null, non-domestic channels, even invalid ones that :func:`is_foreign` rejects."""
    return col(CHANNEL) != DOMESTIC


def collapsed_channel() -> Column:
    """Map all foreign channels to ``foreign``, leaving other values and nulls unchanged."""
    return when(is_foreign(), FOREIGN).otherwise(col(CHANNEL))


def fate() -> Column:
    """Classify a flow as ``retained`` (domestic) or ``exported`` (foreign); otherwise null."""
    return when(is_domestic(), "retained").when(is_foreign(), "exported")
