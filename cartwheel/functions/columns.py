"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> Column:
    """A DATE literal from ``YYYY-MM-DD`` text or a ``datetime.date``."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def text_or_empty(col: Column) -> Column:
    """The column as text, with NULL written as empty text."""
    return F.coalesce(col.cast("string"), F.lit(""))


def period_label(year: Column, week: Column) -> Column:
    """``YYYY-WW``: the year, a dash, and the week left-padded to two digits.

    The week is padded by prefixing a zero and keeping the last two
    characters, so week 7 is ``07`` and week 53 stays ``53``. A NULL year or
    week is written as empty text: ``-07``, ``2019-`` or ``-``.
    """
    week_text = F.right(F.concat(F.lit("0"), week.cast("string")), F.lit(2))
    return F.concat(text_or_empty(year), F.lit("-"), text_or_empty(week_text))


def weekday_name(date: Column) -> Column:
    """Full English weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(date, "EEEE")


def spend_as_double(total: Column) -> Column:
    """An exact decimal sum turned into DOUBLE only at the end."""
    return total.cast("double")


def pair_label(dept_a: Column, dept_b: Column) -> Column:
    """``<department of a> & <department of b>``, a NULL side as empty text."""
    return F.concat(text_or_empty(dept_a), F.lit(" & "), text_or_empty(dept_b))
