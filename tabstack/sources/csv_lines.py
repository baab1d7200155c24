"""Strict CSV parsing that accounts for every input line.

Spark's CSV parser tolerates stray quotes and loosely formatted numbers, and drops some control
characters. This module validates each line against a regex derived from the schema, then loads it,
skips it, or rejects it with a reason. Multiline records are not supported. Parsing uses only
built-in string functions, so it works on both batch and streaming DataFrames.
"""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabstack.functions.evaluation import evaluate_once
from tabstack.operators.lookup import lookup
from tabstack.operators.ordering import with_exclusive_cumsum
from tabstack.workspace import stage_to_parquet

# A field is either double-quoted, with inner quotes doubled, or contains no quotes or commas.
# The quantifiers are possessive, so a line of any length is matched in one pass without recursion.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_NOT_EMPTY = r'(?!(?:"")?(?:,|\r?\z))'
_NEXT_FIELD_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?,'
_FRACTION = r"(?:\.[0-9]++)?"

_WIDENING_TYPES = ["bigint", "double", "string"]


def _bounded_digits_pattern(max_value: int) -> str:
    """Build a regex that matches unsigned integers up to and including ``max_value``."""
    digits = str(max_value)
    less_than_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    alternatives = "|".join(
        [f"[0-9]{{0,{len(digits) - 1}}}+", *less_than_patterns, digits]
    )
    return f"(?=[0-9])0*+(?:{alternatives})(?![0-9])"


def _integer_pattern(bits: int) -> str:
    return f"(?>{_bounded_digits_pattern(2 ** (bits - 1) - 1)}|-{_bounded_digits_pattern(2 ** (bits - 1))})"


# An optional minus sign and ASCII digits within the type's range; doubles may have a decimal part.
_NUMBER_PATTERNS = {
    "int": _integer_pattern(32),
    "bigint": _integer_pattern(64),
    "double": f"-?(?=[0-9])0*+[0-9]{{0,{sys.float_info.max_10_exp}}}+{_FRACTION}",
}


@dataclass(frozen=True)
class CsvLayout:
    """The schema and header prefix of a CSV file. Non-nullable fields form the record ID.

    Fields may be strings, ints, bigints or doubles. The methods take a DataFrame with raw lines in
    ``line_text``, which may end in a carriage return, and preserve its other columns.
    """

    schema: StructType
    header_prefix: str

    def is_skipped(self) -> Column:
        """Return whether a line is empty or a header. Headers may repeat anywhere in a file."""
        line = F.col("line_text")
        return line.isin("", "\r") | line.startswith(self.header_prefix)

    def is_well_formed(self) -> Column:
        """Return whether a line is a data line that conforms to the schema."""
        patterns = [
            ("" if field.nullable else _NOT_EMPTY) + _field_pattern(field)
            for field in self.schema
        ]
        return ~self.is_skipped() & _line_matches(",".join(patterns))

    def load(self, lines: DataFrame) -> DataFrame:
        """Parse well-formed lines into typed columns. Empty fields, quoted or not, become null."""
        return self._typed(
            lines.where(self.is_well_formed()).withColumn("_fields", _fields())
        )

    def reject(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines, each with the first ``reason`` that applies.

        The reasons are 'quoting', 'field_count', 'bad_number' and 'missing_id'.
        """
        malformed_df = lines.where(~self.is_skipped() & ~self.is_well_formed())
        return malformed_df.withColumn("reason", self._fault())

    def judge(self, lines: DataFrame) -> DataFrame:
        """Return the rows of both :meth:`load` and :meth:`reject`, validating each line once.

        Only rejected lines (those with a ``reason``) retain their raw text.
        """
        reason = evaluate_once(F.when(~self.is_well_formed(), self._fault()))
        is_valid = F.isnull("reason")
        column_exprs = {"_fields": F.when(is_valid, _fields())}
        column_exprs["line_text"] = F.when(~is_valid, F.col("line_text"))
        validated_df = lines.where(~self.is_skipped()).withColumn("reason", reason)
        return self._typed(validated_df.withColumns(column_exprs))

    def infer_types(self, lines: DataFrame, group_cols: list[str]) -> DataFrame:
        """Infer the narrowest type (bigint, double or string) for each field within each group.

        Uses every data line with the expected field count. The output columns are ``*group_cols``,
        ``column_name``, ``inferred_type`` (null if all empty), ``n_present`` and ``n_missing``.
        """
        text = F.col("text")
        type_index = (
            F.when(text.rlike(rf"\A{_NUMBER_PATTERNS['bigint']}\z"), 0)
            .when(text.rlike(rf"\A-?[0-9]++{_FRACTION}\z"), 1)
            .when(text != "", 2)
        )
        return (
            lines.where(~self.is_skipped() & self._has_all_fields())
            .select(*group_cols, F.posexplode(_fields()).alias("position", "text"))
            .groupBy(*group_cols, "position")
            .agg(
                F.get(F.lit(self.schema.names), "position").alias("column_name"),
                F.get(F.lit(_WIDENING_TYPES), F.max(type_index)).alias("inferred_type"),
                F.count_if(text != "").alias("n_present"),
                F.count_if(text == "").alias("n_missing"),
            )
            .drop("position")
        )

    def _typed(self, tokenized_df: DataFrame) -> DataFrame:
        def parse_field(position: int, field: StructField) -> Column:
            text = F.nullif(F.get("_fields", position), F.lit(""))
            if isinstance(field.dataType, StringType):
                return F.replace(text, F.lit('""'), F.lit('"'))
            return text.try_cast(field.dataType)

        typed_cols = {
            field.name: parse_field(position, field)
            for position, field in enumerate(self.schema)
        }
        return tokenized_df.withColumns(typed_cols).drop("_fields")

    def _fault(self) -> Column:
        return (
            F.when(~_line_matches(f"{_FIELD}(?:,{_FIELD})*+"), "quoting")
            .when(~self._has_all_fields(), "field_count")
            .when(
                ~_line_matches(",".join(map(_field_pattern, self.schema))), "bad_number"
            )
            .otherwise("missing_id")
        )

    def _has_all_fields(self) -> Column:
        return _line_matches(",".join([_FIELD] * len(self.schema)))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame of numbered lines.

    Returns ``line_id``, ``file_name``, ``line_no``, ``line_text`` and the file's ``first_line``.
    ``line_no`` starts at 1 in each file; ``line_id`` counts from 1 across all files in name order.
    Large files are still read in parallel: a line's number is its position within its input split
    plus the line count of all preceding splits.
    """
    split_keys = ["file_name", "_split_start"]
    lines = stage_to_parquet(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_serial"),
            F.col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("_n"),
        F.min("_serial").alias("_first"),
        F.min_by("line_text", "_serial").alias("first_line"),
    )
    file_window = Window.partitionBy("file_name").orderBy("_split_start")
    file_exprs = {
        "_before_file": F.first("_before"),
        "first_line": F.first("first_line"),
    }
    splits = with_exclusive_cumsum(splits, split_keys, "_n", "_before")
    splits = splits.withColumns(
        {name: expr.over(file_window) for name, expr in file_exprs.items()}
    )
    line_id = F.col("_before") + F.col("_serial") - F.col("_first") + 1
    return lookup(lines, splits, split_keys).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - F.col("_before_file")).alias("line_no"),
        "line_text",
        "first_line",
    )


def _line_matches(pattern: str) -> Column:
    return F.col("line_text").rlike(rf"\A{pattern}\r?\z")


def _fields() -> Column:
    """Split a correctly quoted line into an array of fields, stripping their outer quotes."""
    text = F.col("line_text")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def _field_pattern(field: StructField) -> str:
    """Return the regex for a field's data type, allowing quoted and empty values."""
    if isinstance(field.dataType, StringType):
        return _FIELD
    if number_pattern := _NUMBER_PATTERNS.get(field.dataType.simpleString()):
        return f'(?:{number_pattern}|"{number_pattern}"|""|)'
    raise TypeError(
        f"{field.name}: CSV fields of type {field.dataType} are not supported"
    )
