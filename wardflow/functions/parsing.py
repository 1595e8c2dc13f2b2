"""Strict parsers for numbers and dates in raw text. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import translate, when
from pyspark.sql.types import DataType

from wardflow.schema import DATE, ID, INT, TIME

# Source date formats: yyyy-MM-dd and yyyy/MM/dd, from year 0001 onward.
_DATE_PATTERN = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d\z"
_MAX_DIGITS = {ID: 18, INT: 9}


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd or yyyy/MM/dd format."""
    return when(text.rlike(_DATE_PATTERN), translate(text, "/", "-").try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Numbers are digits only; timestamps are dates at midnight."""
    if data_type in _MAX_DIGITS:
        pattern = rf"\A\d{{1,{_MAX_DIGITS[data_type]}}}\z"
        return when(text.rlike(pattern), text.try_cast(data_type))
    if data_type in (DATE, TIME):
        return parse_date(text).cast(data_type)
    return text
