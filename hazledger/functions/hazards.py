"""Parsing and normalization of supplier-entered values in hazard declarations."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    substring,
    translate,
    when,
)

# Matches a hazard class with an optional division.
HAZARD_CLASS_PATTERN = re.compile(r"[1-9](\.[0-9])?")


def valid_weight_or_null(weight_col: str) -> Column:
    """Return the weight if it is finite and positive, else null. NaN is rejected as Spark orders it above infinity."""
    weight = col(weight_col)
    return when((weight > 0) & (weight < float("inf")), weight)


def says_yes(answer: str) -> Column:
    """Check whether the answer is 'yes' or 'y', ignoring case and surrounding spaces."""
    return col(answer).rlike(r"(?i)\A *y(es)? *\z")


def normalized_un_number(text: str) -> Column:
    """Normalize values such as 'un 1234', 'UN-1234' and '1234' to 'UN1234'. Return null if invalid."""
    stripped = translate(text, " -", "")
    return when(
        stripped.rlike(r"(?i)\A(UN)?[0-9]{4}\z"),
        concat(lit("UN"), substring(stripped, -4, 4)),
    )


def valid_class_or_null(text: Column) -> Column:
    """Return the hazard class if it is formatted like '3' or '2.1', else null."""
    return when(text.rlike(rf"\A{HAZARD_CLASS_PATTERN.pattern}\z"), text)


def normalized_class(text: str) -> Column:
    """Extract the hazard class from values such as '3 ' and 'Class 9'. Return null if there is no valid class."""
    return valid_class_or_null(
        regexp_extract(text, r"(?i)\A\s*+(?:class)?\s*+([0-9.]+)\s*\z", 1)
    )


def packing_severity(group_col: str) -> Column:
    """Map a packing group to a severity from 3 (group I, the most dangerous) to 1 (group III), or 0 if invalid.

    Lowercase and numeric forms are accepted: 'ii' and '2' both mean group II.
    """
    patterns = {3: "I|1", 2: "II|2", 1: "III|3"}
    matches = (
        when(col(group_col).rlike(rf"(?i)\A *({pattern}) *\z"), severity)
        for severity, pattern in patterns.items()
    )
    return coalesce(*matches, lit(0))
