"""Tests for benchmark decontamination. All questions are synthetic."""

import pytest

from tabstack import limits
from tabstack.llm import queries
from tabstack.llm.decontamination import (
    ContaminationRule,
    drop_leaks,
    find_contamination,
    flag_contamination,
)
from tests.llm import corpus


def make_question(
    buyer="Alice",
    recipient="Bob",
    asked=None,
    first="12",
    second="3.5",
    unit="kg",
    last_unit=None,
):
    return (
        f"{buyer} buys {first} {unit} of apples and gives {second} {unit} of them to {recipient}. "
        f"How many {last_unit or unit} does {asked or buyer} keep after meeting {recipient}?"
    )


BENCHMARK_ITEMS = [
    (1, make_question()),
    (2, make_question("Eve", "Max", first="8")),
    (3, "what is the capital of Peru?"),
    (4, "1, 1, 2, 3, 5, 8, 13, 21, 34, 55"),
    (5, corpus.generate_text("item", 100)),
    (6, None),
    (7, "too short"),
]
CASES = {
    "verbatim": (make_question(), 1),
    "other values": (
        make_question("Mary Ann", "Chen", first="1,000", second="two", unit="pounds"),
        1,
    ),
    "lower case": (make_question(first="99").lower(), 1),
    "upper case and other marks": (make_question().upper().replace(" ", "!! |\n"), 1),
    "a short item": ("what is the capital of France?", 3),
    "the same figures": (BENCHMARK_ITEMS[3][1], 4),
    "a part of a long item": (" ".join(BENCHMARK_ITEMS[4][1].split()[40:60]), 5),
    "other figures": ("2, 2, 4, 6, 10, 16, 26, 42, 68, 110", None),
    "a few words of an item": (" ".join(BENCHMARK_ITEMS[4][1].split()[40:50]), None),
    "a word in a name's place": ("what is the capital of banks?", None),
    "an item that is too short": ("too short", None),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, BENCHMARK_ITEMS * 2, "benchmark")
    )


@pytest.mark.parametrize("broadcast_bytes", [limits.BROADCAST_BYTES.default, 0])
def test_distinguishes_contamination_from_similar_text(
    spark, benchmark_items, set_limit, broadcast_bytes
):
    set_limit(limits.BROADCAST_BYTES, broadcast_bytes)
    rows = [
        (
            doc_id,
            f"{corpus.generate_text(name, 500)} {passage} {corpus.generate_text(doc_id, 30)}",
            name,
        )
        for doc_id, (name, (passage, _)) in enumerate(CASES.items())
    ]
    docs_df = corpus.make_dataframe(spark, rows)
    matches_df = find_contamination(docs_df, benchmark_items)
    rows_by_case = {
        row.lang: row for row in flag_contamination(docs_df, matches_df).collect()
    }
    assert {name: row.item_id for name, row in rows_by_case.items()} == {
        name: item_id for name, (_, item_id) in CASES.items()
    }
    assert all(
        row.contaminated == row.n_items == bool(row.item_id)
        for row in rows_by_case.values()
    )
    assert (rows_by_case["verbatim"].coverage, rows_by_case["verbatim"].n_changed) == (
        1.0,
        0,
    )
    assert (
        rows_by_case["other values"].coverage,
        rows_by_case["other values"].n_changed,
    ) == (1.0, 5)


def test_requires_consistent_slot_substitutions(spark, benchmark_items):
    texts = [
        make_question("Ida", "Tom", unit="lb"),
        make_question("Ida", "Tom", asked="Zoe"),
        make_question("Ida", "Ida"),
        make_question("Ida", "Tom", asked="Tom", last_unit="hours"),
    ]
    docs_df = corpus.make_dataframe(spark, enumerate(texts))

    def get_contaminated_ids(rule):
        return sorted(
            row.doc_id
            for row in find_contamination(docs_df, benchmark_items, rule).collect()
        )

    assert get_contaminated_ids(ContaminationRule(min_consistency=1.0)) == [0]
    assert get_contaminated_ids(ContaminationRule()) == [0, 1, 2]


def test_match_window_does_not_span_documents(spark, benchmark_items):
    docs_df = corpus.make_dataframe(
        spark, [(1, "what is the"), (1, "capital of Peru?")]
    ).coalesce(1)
    assert find_contamination(docs_df, benchmark_items).isEmpty()


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(
    spark, awkward_docs, benchmark_items
):
    contaminated_rows = [
        (7, make_question()),
        (None, f"{corpus.generate_text(5, 50_000)} {make_question()}"),
    ] * 2
    docs_df = awkward_docs.union(
        corpus.with_conflicting_columns(corpus.make_dataframe(spark, contaminated_rows))
    )
    clean_df = drop_leaks(docs_df, find_contamination(docs_df, benchmark_items))
    assert corpus.row_multiset(clean_df) == corpus.row_multiset(awkward_docs)
    assert find_contamination(docs_df, benchmark_items.limit(0)).isEmpty()


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, any_dir):
    items = [text for (text,) in corpus.read_rows(any_dir, "benchmark", "text") if text]
    expected = [
        (doc_id, any(item in (text or "") for item in items if len(item.split()) >= 5))
        for doc_id, text in corpus.read_rows(any_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.benchmark_contamination(spark, any_dir).select(
        "doc_id", "contaminated"
    )
    assert sorted(corpus.row_multiset(result_df).elements(), key=str) == sorted(
        expected, key=str
    )
