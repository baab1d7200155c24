"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices.

Only line hashes are shuffled. They are keyed by host and line and pre-aggregated in each task, so
neither a large site nor a common line causes skew. A site averaging L lines per page has fewer than
L / ``max_share`` boilerplate lines regardless of its page count, so each page can be filtered in
place against its site's list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.llm.rows import pack_and_join, unpack_rows
from tabstack.operators.lookup import LookupTable, lookup
from tabstack.workspace import checkpoint_eagerly

_TRIM_CHARS = " \t\r"
_URL_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[.*?\]|[^/?#:\s]*)"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    host = F.lower(F.regexp_extract(url, _URL_HOST_PATTERN, 1))
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def find_boilerplate(
    pages: DataFrame,
    host: Column | str,
    text_column: str = "text",
    max_share: float = 0.02,
    min_pages: int = 5,
    copies_once: bool = False,
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``n_pages`` and ``share`` for each boilerplate line.

    A line is boilerplate if it appears on more than ``max_share`` of a host's pages and on at least
    ``min_pages`` of them; the minimum protects the content of small sites. Lines are compared after
    trimming spaces, tabs and carriage returns. Blank lines are never boilerplate.

    Every row counts as a page, including duplicates and rows without text. Rows with a null host
    are ignored. With ``copies_once``, a host's pages with the same lines are deduplicated first,
    so that the content of duplicate pages is not mistaken for boilerplate.
    """
    # Add a blank sentinel line to every page, so its count is the host's total page count.
    blank_hash = _hash_line(F.lit(""))
    hashes = F.coalesce(F.transform(_split_lines(text_column), _hash_line), F.array())
    hashes = F.array_union(F.array(blank_hash), hashes)
    pages = pages.select(_as_host(host).alias("host"), hashes.alias("hashes")).dropna(
        subset="host"
    )
    line_counts = checkpoint_eagerly(
        (pages.distinct() if copies_once else pages)
        .select("host", F.explode_outer("hashes").alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    is_total = F.col("line_hash") == blank_hash
    host_totals = line_counts.where(is_total).select(
        "host", F.col("n_pages").alias("total")
    )
    shares = lookup(line_counts.where(~is_total), host_totals, ["host"], "inner")
    shares = shares.withColumn("share", F.col("n_pages") / F.col("total")).drop("total")
    return shares.where(F.col("share") > max_share)


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str,
    text_column: str = "text",
    max_share: float = 0.02,
    min_pages: int = 5,
    count: str | None = "n_lines_removed",
    copies_once: bool = False,
) -> DataFrame:
    """Remove all lines found by :func:`find_boilerplate` and add the number removed as ``count``.

    All rows are preserved, including duplicates, and empty input gives empty output. Remaining
    lines keep their order and bytes regardless of text length. Text that is all boilerplate becomes
    empty, and null or empty text is unchanged. Other columns pass through, except that an existing
    column with the name given by ``count`` is overwritten.
    """
    boilerplate = find_boilerplate(
        pages, host, text_column, max_share, min_pages, copies_once
    )
    hashes_by_host = boilerplate.groupBy("host").agg(
        F.collect_list("line_hash").alias("of_host")
    )
    page_columns = {"host": _as_host(host), "lines": _split_lines(text_column)}
    joined = pack_and_join(
        pages, LookupTable.of(hashes_by_host, ["host"]), page_columns
    )

    joined = joined.withColumn(
        "of_page", F.array_intersect("of_host", F.transform("lines", _hash_line))
    )
    content_lines = F.filter(
        "lines", lambda line: ~F.array_contains("of_page", _hash_line(line))
    )
    content_lines = F.when(F.array_size("of_page") > 0, content_lines).otherwise(
        F.col("lines")
    )
    n_removed = F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
    outputs = {text_column: F.array_join("kept", "\n")} | (
        {count: n_removed} if count else {}
    )
    return unpack_rows(joined.withColumn("kept", content_lines), outputs)


def _as_host(host: Column | str) -> Column:
    return (F.col(host) if isinstance(host, str) else host).cast("string")


def _split_lines(text_column: str) -> Column:
    return F.split(F.col(text_column).cast("string"), "\n")


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))
