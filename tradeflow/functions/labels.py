"""Expressions that map labels using small literal lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at


def look_up(label: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up the label in ``mapping``, returning null if it is not found."""
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), label)


def recode(label: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace the labels in ``replacements``, leaving all others unchanged."""
    return coalesce(look_up(label, replacements) if replacements else lit(None), label)


def level_position(label: Column | str, levels: Sequence[str]) -> Column:
    """Return the 1-based index of the label in ``levels``, or null if it is not found."""
    return look_up(label, {level: index for index, level in enumerate(levels, start=1)})
