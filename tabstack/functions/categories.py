"""Merge and encode categories using a small, static mapping. Values are matched exactly."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode(value: Column, codes: Mapping, default=None) -> Column:
    """Map a value to its code. Null or unknown values map to ``default`` (null if not set)."""
    lookup = F.create_map(*[F.lit(item) for pair in codes.items() for item in pair])
    code = F.try_element_at(lookup, value)
    return code if default is None else F.coalesce(code, F.lit(default))


def encode_strictly(value: Column, codes: Mapping) -> Column:
    """Map a value to its code. A null or unknown value fails the job with an error naming it."""
    quoted = F.coalesce(
        F.concat(F.lit("'"), value.cast("string"), F.lit("'")), F.lit("null")
    )
    return F.coalesce(
        encode(value, codes), F.raise_error(F.concat(F.lit("no code for "), quoted))
    )


def merge_categories(value: Column, mapping: Mapping) -> Column:
    """Replace values found in ``mapping``, leaving all others (including null) unchanged."""
    return F.coalesce(encode(value, mapping), value)
