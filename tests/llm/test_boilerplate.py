import pytest
from pyspark.sql import functions as F

from tabstack import limits
from tabstack.llm.boilerplate import extract_host, remove_boilerplate
from tests.llm import corpus
from tests.support import column


@pytest.mark.parametrize("broadcast_bytes", [limits.BROADCAST_BYTES.default, 0])
def test_removes_only_lines_frequent_within_host(spark, set_limit, broadcast_bytes):
    set_limit(limits.BROADCAST_BYTES, broadcast_bytes)
    pages = [("shop", f"Menu\nown {n}\n\n  Menu \r", f"own {n}\n", 2) for n in range(6)]
    pages += [("shop", "Menu", "", 1), ("shop", None, None, 0), ("shop", "", "", 0)]
    unchanged = [("shop", "echo\n" * 50)]
    unchanged += [("blog", "Menu" if n < 5 else f"post {n}") for n in range(10)]
    unchanged += [("tiny", "Menu")] * 2 + [(None, "Menu")] * 9
    pages += [(host, text, text, 0) for host, text in unchanged]

    df = spark.createDataFrame(
        pages, "site string, body string, wanted string, n_wanted int"
    )
    rows = remove_boilerplate(df, "site", "body", max_share=0.5, min_pages=3).collect()
    assert len(rows) == len(pages)
    assert all(
        (row.body, row.n_lines_removed) == (row.wanted, row.n_wanted) for row in rows
    )


@pytest.mark.parametrize(
    ("copies_once", "left"), [(True, "story\nits end"), (False, "")]
)
def test_duplicated_page_keeps_content_when_duplicates_count_once(
    spark, copies_once, left
):
    pages = [("news", f"Menu\nown {n}", f"own {n}") for n in range(6)] + [
        ("news", None, None)
    ]
    pages += [("news", "Menu\nstory\nits end", left)] * 20
    df = spark.createDataFrame(pages, "site string, text string, wanted string")
    rows = remove_boilerplate(
        df, "site", max_share=0.5, copies_once=copies_once
    ).collect()
    assert len(rows) == len(pages) and all(row.text == row.wanted for row in rows)


def test_removes_only_footer_from_edge_case_rows(awkward_docs):
    site_df = awkward_docs.where(F.col("source").isNotNull())
    with_footer_df = site_df.withColumn("text", F.concat("text", F.lit("\nfooter")))
    assert corpus.row_multiset(
        remove_boilerplate(with_footer_df, "source", count=None)
    ) == corpus.row_multiset(site_df)


def test_extracts_host_from_url(spark):
    urls = [
        "HTTPS://www.Example.org:80/a?b#c",
        "//user@example.org./",
        "http://[::1]/",
        "x",
        None,
    ]
    hosts_df = corpus.make_dataframe(spark, enumerate(urls)).select(
        extract_host("text").alias("host")
    )
    assert column(hosts_df, "host") == [
        "example.org",
        "example.org",
        "[::1]",
        None,
        None,
    ]
