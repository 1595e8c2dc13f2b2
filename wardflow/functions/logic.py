"""Helpers for combining conditions and building literals."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, when


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal without the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, treating null conditions as false."""
    labels = [when(condition, label) for label, condition in cases]
    return coalesce(*labels, lit(otherwise).cast("string"))
