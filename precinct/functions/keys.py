"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL part of a hashed key, kept identical to the warehouse's
# established keys so that hashes stay comparable across systems.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def hash_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_TOKEN))
        for c in cols
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def date_key(d: str | Column) -> Column:
    """YYYYMMDD as an integer; NULL for a NULL date."""
    day = F.col(d) if isinstance(d, str) else d
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
