"""Derive columns from free text."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of ASCII letters directly followed by a period. The lookbehind anchors the match
# to the start of the run, which keeps the search linear in the length of the text.
ABBREVIATION_PATTERN = r"(?<![A-Za-z])([A-Za-z]+)\."


def first_abbreviation(text: Column) -> Column:
    """Extract the first word that ends in a period, excluding the period.

    Returns an empty string if there is no match, and null for null input.
    """
    return F.regexp_extract(text, ABBREVIATION_PATTERN, 1)


def apply_text_function(text: Column, func: Callable[[str], str | None]) -> Column:
    """Apply a Python function to each non-null value with a pandas UDF. Nulls pass through."""

    @F.pandas_udf("string")
    def apply_to_batch(values: pd.Series) -> pd.Series:
        return values.map(func, na_action="ignore")

    return apply_to_batch(text)
