import pytest
from pyspark.sql import functions as F

from tabstack.functions.categories import encode, encode_strictly, merge_categories
from tabstack.functions.evaluation import evaluate_once
from tabstack.functions.numeric import bin_index, truncate
from tabstack.functions.text import apply_text_function, first_abbreviation
from tests.support import column, get_physical_plan

NAN = float("nan")


@pytest.fixture
def evaluate(spark):
    def apply(function, values, value_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {value_type}")
        return column(df.select(function(F.col("x")).alias("y")), "y")

    return apply


def test_bins_are_right_closed(evaluate):
    fares = [-1.0, 7.925, 7.926, 14.5, 31.275, 31.3, None, NAN]
    bin_indexes = evaluate(
        lambda fare: bin_index(fare, [7.925, 14.5, 31.275]), fares, "double"
    )
    assert bin_indexes == [0, 0, 1, 1, 2, 3, None, None]


def test_bin_index_counts_duplicate_edges_and_rejects_descending_edges(evaluate):
    assert evaluate(lambda value: bin_index(value, [1, 1, 2]), [1, 2, 3], "int") == [
        0,
        2,
        3,
    ]
    with pytest.raises(ValueError, match="ascend"):
        bin_index(F.col("x"), [2, 1])


def test_truncate_rounds_toward_zero(evaluate):
    assert evaluate(truncate, [32.9, 0.17, -1.9, None, NAN], "double") == [
        32,
        0,
        -1,
        None,
        None,
    ]


def test_unknown_categories_encode_to_null_or_default_or_raise(evaluate):
    codes, values = {"S": 0, "Q": 1}, ["Q", "q", None]
    assert evaluate(lambda port: encode(port, codes), values, "string") == [
        1,
        None,
        None,
    ]
    assert evaluate(lambda port: encode(port, codes, default=0), values, "string") == [
        1,
        0,
        0,
    ]
    assert evaluate(
        lambda port: encode_strictly(port, codes), ["Q", "S"], "string"
    ) == [1, 0]
    for value, value_repr in (("q", "'q'"), (None, "null")):
        with pytest.raises(Exception, match=f"no code for {value_repr}"):
            evaluate(lambda port: encode_strictly(port, codes), [value], "string")


def test_merge_categories_preserves_unmapped_values(evaluate):
    merged = evaluate(
        lambda title: merge_categories(title, {"Ms": "Miss"}),
        ["Ms", "MS", None],
        "string",
    )
    assert merged == ["Miss", "MS", None]


def test_first_abbreviation_handles_text_of_any_length(evaluate):
    texts = [
        "St. Vorn, Mrs. Ula",
        "Véry. x",
        "no period",
        "1. .",
        None,
        "a" * 500_000 + " Dr.",
    ]
    assert evaluate(first_abbreviation, texts, "string") == [
        "St",
        "ry",
        "",
        "",
        None,
        "Dr",
    ]


def test_apply_text_function_processes_empty_strings_and_skips_nulls(evaluate):
    def uppercase_with_suffix(text):
        return apply_text_function(text, lambda value: value.upper() + "!")

    assert evaluate(uppercase_with_suffix, ["é", "", None], "string") == [
        "É!",
        "!",
        None,
    ]


def test_evaluate_once_prevents_reevaluation_in_filter(spark):
    title = first_abbreviation(F.col("id").cast("string"))
    titles_df = spark.range(3).withColumn("title", evaluate_once(title))
    assert titles_df.count() == 3
    assert (
        get_physical_plan(titles_df.where("title is not null and title != 'Mr'")).count(
            "regexp_extract"
        )
        == 1
    )
