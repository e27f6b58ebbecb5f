"""Rule-table labels: first matching rule wins, otherwise a default.

The rule tables below are the business vocabulary of the warehouse and must stay
exactly as written: labels are matched and reported as these literal strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality flag: (raw column whose NULL triggers the flag, flag), checked in this order.
QUALITY_FLAG_RULES = [
    ("Date", "MISSING_DATE"),
    ("Primary_Type", "MISSING_CRIME_TYPE"),
    ("Location_Description", "MISSING_LOCATION"),
]
QUALITY_FLAG_DEFAULT = "VALID"
QUALITY_FLAGS = ["VALID", "MISSING_DATE", "MISSING_CRIME_TYPE", "MISSING_LOCATION"]

# Crime category by exact primary offence type, first list that holds the type wins.
CRIME_CATEGORY_RULES = [
    (["HOMICIDE", "ASSAULT", "BATTERY", "CRIMINAL SEXUAL ASSAULT"], "Violent Crime"),
    (["BURGLARY", "THEFT", "MOTOR VEHICLE THEFT", "ROBBERY"], "Property Crime"),
    (["NARCOTICS", "OTHER NARCOTIC VIOLATION"], "Drug Related"),
    (["PUBLIC PEACE VIOLATION", "DISORDERLY CONDUCT"], "Public Order"),
]
CRIME_CATEGORY_DEFAULT = "Other"

# Severity level by exact primary offence type.
SEVERITY_RULES = [
    (["HOMICIDE", "CRIMINAL SEXUAL ASSAULT"], "High Severity"),
    (["ASSAULT", "BATTERY", "ROBBERY", "BURGLARY"], "Medium Severity"),
]
SEVERITY_DEFAULT = "Low Severity"

# Location category by case-insensitive substring of the place description.
LOCATION_CATEGORY_RULES = [
    (["STREET", "SIDEWALK"], "Street/Public Area"),
    (["RESIDENCE", "APARTMENT"], "Residential"),
    (["STORE", "RESTAURANT"], "Commercial"),
    (["SCHOOL", "COLLEGE"], "Educational"),
    (["PARK", "BEACH"], "Recreational"),
]
LOCATION_CATEGORY_DEFAULT = "Other"

# Case classification by (arrest made, domestic incident); a NULL flag gives the default.
CASE_CLASSIFICATION_RULES = [
    ((True, True), "Domestic with Arrest"),
    ((True, False), "Non-Domestic with Arrest"),
    ((False, True), "Domestic without Arrest"),
    ((False, False), "Non-Domestic without Arrest"),
]
CASE_CLASSIFICATION_DEFAULT = "Unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _chain(cases: Sequence[tuple[Column, str]], default: str) -> Column:
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def quality_flag(rules=QUALITY_FLAG_RULES, default: str = QUALITY_FLAG_DEFAULT) -> Column:
    """Label a row by the first listed column that is NULL."""
    return _chain([(F.col(c).isNull(), label) for c, label in rules], default)


def classify_by_list(c: str | Column, rules, default: str) -> Column:
    """Label by exact, case-sensitive membership; NULL falls through to the default."""
    col = _col(c)
    return _chain([(col.isin(values), label) for values, label in rules], default)


def classify_by_substring(c: str | Column, rules, default: str) -> Column:
    """Label by the first case-insensitive substring found in the value."""
    col = _col(c)
    cases = []
    for needles, label in rules:
        cond = None
        for needle in needles:
            hit = col.ilike(f"%{needle}%")
            cond = hit if cond is None else (cond | hit)
        cases.append((cond, label))
    return _chain(cases, default)


def crime_category(c: str | Column = "primary_crime_type") -> Column:
    return classify_by_list(c, CRIME_CATEGORY_RULES, CRIME_CATEGORY_DEFAULT)


def severity_level(c: str | Column = "primary_crime_type") -> Column:
    return classify_by_list(c, SEVERITY_RULES, SEVERITY_DEFAULT)


def location_category(c: str | Column = "location_description") -> Column:
    return classify_by_substring(c, LOCATION_CATEGORY_RULES, LOCATION_CATEGORY_DEFAULT)


def classify_flags(a: str | Column, b: str | Column, rules=CASE_CLASSIFICATION_RULES,
                   default: str = CASE_CLASSIFICATION_DEFAULT) -> Column:
    """Four labels for two booleans; the default when either is NULL."""
    x, y = _col(a), _col(b)
    cases = [((x == F.lit(va)) & (y == F.lit(vb)), label) for (va, vb), label in rules]
    return _chain(cases, default)


def hierarchy_label(c: str | Column, noun: str, unknown_value: str = "-1") -> Column:
    """'Beat 0111' style label, or 'Unknown Beat' for the unknown sentinel."""
    col = _col(c)
    return F.when(col == F.lit(unknown_value), F.lit(f"Unknown {noun}")).otherwise(
        F.concat(F.lit(f"{noun} "), col)
    )


def never_null(predicate: Column) -> Column:
    """A boolean flag that is false where the predicate is NULL."""
    return F.coalesce(predicate, F.lit(False))


def indicator(flag: str | Column) -> Column:
    """1 for a true flag, 0 for false or NULL: an additive measure."""
    return F.when(_col(flag), F.lit(1)).otherwise(F.lit(0))
