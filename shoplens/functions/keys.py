"""Surrogate keys and date keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shoplens.functions.text import ColumnOrName, _col


def hash_key(*parts: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '|'.

    NULL parts are skipped; a single NULL part gives a NULL key.  Dates appear as
    ``yyyy-MM-dd`` and integers as decimal text.
    """
    cols = [_col(p).cast("string") for p in parts]
    if len(cols) == 1:
        return F.md5(cols[0])
    return F.md5(F.concat_ws("|", *cols))


def date_key(c: ColumnOrName) -> Column:
    """A date as the integer yyyymmdd (20200131); NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
