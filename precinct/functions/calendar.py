"""Calendar attributes of a date column, as carried by the date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from precinct.functions.keys import date_key


def day_of_week_number(d: Column) -> Column:
    """Sunday is 0 and Saturday is 6."""
    return (F.dayofweek(d) - 1).cast("int")


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def padded_name(d: Column, pattern: str, width: int = 9) -> Column:
    """Full month or day name, blank-padded on the right to a fixed width."""
    return F.rpad(F.date_format(d, pattern), width, " ")


def calendar_columns(d: Column, today: date) -> list[Column]:
    """The twenty dimension columns for date ``d``; ``today`` anchors the relative flags."""
    year = F.year(d)
    quarter = F.quarter(d)
    month = F.month(d)
    today_lit = F.lit(today)
    return [
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        year.cast("int").alias("year_number"),
        F.concat(F.lit("Y"), year.cast("string")).alias("year_name"),
        quarter.cast("int").alias("quarter_number"),
        F.concat(F.lit("Q"), quarter.cast("string"), F.lit(" "), year.cast("string")).alias("quarter_name"),
        month.cast("int").alias("month_number"),
        padded_name(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.concat(F.lit("M"), F.lpad(month.cast("string"), 2, "0"), F.lit(" "), year.cast("string")).alias("month_year_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        day_of_week_number(d).alias("day_of_week_number"),
        padded_name(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_short_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        (~is_weekend(d)).alias("is_weekday"),
        is_weekend(d).alias("is_weekend"),
        (d == today_lit).alias("is_current_day"),
        (year == F.year(today_lit)).alias("is_current_year"),
    ]
