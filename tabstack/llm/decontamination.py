"""Detect benchmark contamination in a corpus, even where numbers, names or units were changed.

Documents and benchmark items are tokenized with :mod:`tabstack.llm.templates`, split into sliding
windows and joined on the window hash. Matches between a document and an item at the same relative
offset form a passage. A passage counts as contamination if it is long enough and its slots are
consistent: each item value always has the same replacement, and distinct values stay distinct.

The corpus is scanned once. During the scan, a bounded-size Bloom filter drops nearly all windows
absent from the benchmark, with no false negatives, so only candidate matches reach the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabstack.llm.batches import WorkerCache, Ragged, iter_chunks, to_utf8_bytes
from tabstack.llm.rows import (
    DOCUMENT_KEY,
    pack_and_join,
    document_key,
    alias_columns,
    unpack_rows,
)
from tabstack.llm.templates import Reading, token_reader
from tabstack.operators.lookup import LookupTable

# The Bloom filter uses four 64-bit cells per window, up to 32 MiB, and sets four bits in one cell.
_CELLS_PER_WINDOW = 4
_MAX_CELL_BITS = 22
_BLOOM_HASH_SHIFTS = 0, 6, 12, 18
_WINDOW_SCHEMA = "hash long, position long, slots array<long>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a passage as contamination.

    A passage must match ``min_tokens`` tokens of an item, or ``min_share`` of them if that is less,
    in windows of ``window`` tokens. Items shorter than a window must match in full. Items with
    fewer than ``shortest_item`` tokens, including null or empty ones, are skipped.

    Consistency is 1 if the item's slot values map one-to-one to the passage's, and decreases with
    each additional pairing. The default tolerates values that were equal only by chance.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.8
    shortest_item: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per distinct document and leaked item, with the best passage's metrics.

    The columns are ``doc_id``, the document key, ``item_id``, ``coverage`` (the matched fraction of
    the item), ``consistency`` and ``n_changed`` (the number of replaced slot values). Items that
    differ only in their slot values share a template, reported under the lowest item id. Null or
    empty documents never match, and long ones are not truncated. Duplicate rows count once, ids may
    be null, and other columns are ignored. The result is empty if either input is empty.
    """
    windows = LookupTable.of(
        _item_windows(benchmark, item_id, item_text, rule), ["hash"]
    )
    doc_windows = _document_windows(docs, id_column, text, windows)
    # Above the broadcast threshold, AQE splits partitions skewed by common windows.
    item_windows = (
        F.broadcast(windows.table) if windows.can_broadcast else windows.table
    )
    matches = doc_windows.join(item_windows, "hash")

    doc_keys = "doc_id", *DOCUMENT_KEY
    offset = F.col("position") - F.col("item_position")
    passages = matches.groupBy(
        *doc_keys, "template", "item_id", "n_tokens", "width", offset
    ).agg(
        F.collect_set(F.struct("item_position", "item_slots", "slots")).alias("windows")
    )
    min_matched = F.least(
        F.lit(rule.min_tokens), F.ceil(rule.min_share * F.col("n_tokens"))
    )
    leaks = passages.withColumns(
        _passage_metrics(F.col("windows"), F.col("width"))
    ).where(
        (F.col("n_matched") >= min_matched)
        & (F.col("consistency") >= rule.min_consistency)
    )
    coverage = (F.col("n_matched") / F.col("n_tokens")).alias("coverage")
    best = F.max(F.struct(coverage, "consistency", "n_changed")).alias("best")
    return (
        leaks.groupBy(*doc_keys, "item_id")
        .agg(best)
        .select(*doc_keys, "item_id", "best.*")
    )


def flag_contamination(
    docs: DataFrame, leaks: DataFrame, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Annotate each row with the results of :func:`find_contamination`.

    Adds ``contaminated`` and ``n_items``, plus ``item_id``, ``coverage`` and ``n_changed`` for the
    item with the highest coverage (lowest id on a tie). Duplicate rows get the same values.
    """
    sort_key = F.struct(-F.col("coverage"), "item_id", "coverage", "n_changed")
    summary = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n"), F.min(sort_key).alias("best")
    )
    details = {
        name: F.col("best")[name] for name in ("item_id", "coverage", "n_changed")
    }
    leak_lookup = LookupTable.of(
        summary.select(*DOCUMENT_KEY, "n", *alias_columns(details)), DOCUMENT_KEY
    )
    flag_columns = {
        "contaminated": F.col("n").isNotNull(),
        "n_items": F.coalesce("n", F.lit(0)),
    }
    joined = pack_and_join(docs, leak_lookup, document_key(id_column, text))
    return unpack_rows(joined, flag_columns | {name: F.col(name) for name in details})


def drop_leaks(
    docs: DataFrame, leaks: DataFrame, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the others unchanged."""
    leak_lookup = LookupTable.of(leaks.groupBy(*DOCUMENT_KEY).count(), DOCUMENT_KEY)
    return unpack_rows(
        pack_and_join(docs, leak_lookup, document_key(id_column, text)).where(
            F.isnull("count")
        )
    )


def _passage_metrics(windows: Column, width: Column) -> dict[str, Column]:
    def count_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    covered = F.transform(
        windows["item_position"], lambda pos: F.sequence(pos, pos + width - 1)
    )
    item_slots = F.flatten(windows["item_slots"])
    doc_slots = F.flatten(windows["slots"])
    n_pairs = count_distinct(
        F.zip_with(item_slots, doc_slots, lambda old, new: F.xxhash64(old, new))
    )
    n_one_to_one = F.least(count_distinct(item_slots), count_distinct(doc_slots))
    changed = F.zip_with(
        item_slots, doc_slots, lambda old, new: F.when(old != new, old)
    )
    return {
        "n_matched": count_distinct(F.flatten(covered)),
        "consistency": F.coalesce(F.try_divide(n_one_to_one, n_pairs), F.lit(1.0)),
        "n_changed": count_distinct(F.array_compact(changed)),
    }


def _item_windows(
    benchmark: DataFrame, item_id: str, text: str, rule: ContaminationRule
) -> DataFrame:
    """Return the windows of each distinct benchmark template, with one item's slot values."""
    items = benchmark.select(
        F.col(item_id).alias("item_id"), to_utf8_bytes(text).alias("text")
    )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = token_reader()
        for chunk in iter_chunks(batches, "text"):
            for tokenized in Reading.both(tokenize(Ragged.of_binary(chunk["text"]))):
                n_tokens = tokenized.tokens.lengths
                widths = np.minimum(n_tokens, rule.window)
                for width in np.unique(
                    widths[n_tokens >= max(1, rule.shortest_item)]
                ).tolist():
                    hashes = tokenized.window_hashes(width)
                    row_mask = (widths == width) & (n_tokens >= rule.shortest_item)
                    starts = np.flatnonzero(row_mask.repeat(n_tokens)[: len(hashes)])
                    rows, columns = _extract_windows(tokenized, hashes, starts, width)
                    yield pa.record_batch(
                        {
                            "item_id": chunk["item_id"].take(rows),
                            "template": _template_hashes(
                                tokenized, hashes, row_mask, width
                            )[rows],
                            "n_tokens": n_tokens[rows],
                            "width": widths[rows],
                            **columns,
                        }
                    )

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {id_type}, template long, n_tokens long, width long, {_WINDOW_SCHEMA}"
    )
    group_keys = (
        "hash",
        "template",
        "n_tokens",
        "width",
        F.col("position").alias("item_position"),
    )
    first_item = F.min(F.struct(F.isnull("item_id"), "item_id", "slots")).alias("first")
    windows = (
        items.mapInArrow(generate_windows, schema).groupBy(*group_keys).agg(first_item)
    )
    item_columns = {
        "item_id": F.col("first.item_id"),
        "item_slots": F.col("first.slots"),
    }
    return windows.withColumns(item_columns).drop("first")


def _template_hashes(
    tokenized: Reading, window_hashes: np.ndarray, row_mask: np.ndarray, width: int
) -> np.ndarray:
    """Hash the windows and token repetition pattern of each text selected by ``row_mask``."""
    hashes = np.zeros(len(row_mask), np.uint64)
    offsets = tokenized.tokens.offsets
    for row in np.flatnonzero(row_mask):
        start, stop = offsets[row : row + 2]
        _, first_indices, inverse = np.unique(
            tokenized.tokens.values[start:stop], True, True
        )
        windows = window_hashes[start : stop - width + 1]
        hashes[row] = xxh64_intdigest(
            windows.tobytes() + first_indices[inverse].tobytes()
        )
    return hashes.view(np.int64)


def _document_windows(
    docs: DataFrame, id_column: str, text: str, item_windows: LookupTable
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``item_windows``."""
    spark = docs.sparkSession
    key = {"doc_id": F.col(id_column), **document_key(id_column, text)}
    widths = [
        row.width for row in item_windows.table.select("width").distinct().collect()
    ]
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_windows))
    tokenizer = WorkerCache(spark, token_reader)
    docs = docs.select(*alias_columns(key), to_utf8_bytes(text).alias("text"))
    key_names = list(key)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            for tokenized in Reading.both(
                tokenizer.get()(Ragged.of_binary(chunk["text"]))
            ):
                for width in widths:
                    hashes = tokenized.window_hashes(width)
                    starts = _probe_bloom_filter(bloom_filter.value, hashes)
                    rows, columns = _extract_windows(tokenized, hashes, starts, width)
                    yield pa.record_batch(
                        {name: chunk[name].take(rows) for name in key_names} | columns
                    )

    return docs.mapInArrow(
        scan, f"{docs.drop('text').schema.toDDL()}, {_WINDOW_SCHEMA}"
    )


def _extract_windows(
    tokenized: Reading, hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, dict]:
    """Return the windows' row indices and columns, dropping any that cross a text boundary."""
    offsets = tokenized.tokens.offsets
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + width <= offsets[rows + 1]
    rows, starts = rows[in_bounds], starts[in_bounds]
    return rows, {
        "hash": hashes[starts].view(np.int64),
        "position": starts - offsets[rows],
        "slots": tokenized.slot_values(starts, width).to_lists(),
    }


def _build_bloom_filter(windows: LookupTable) -> np.ndarray:
    n_index_bits = min(
        (_CELLS_PER_WINDOW * windows.n_rows + 1).bit_length(), _MAX_CELL_BITS
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(hash >>> {shift} & 63))" for shift in _BLOOM_HASH_SHIFTS
        )
    )
    cell_index = F.shiftrightunsigned("hash", 64 - n_index_bits).alias("cell")
    nonzero_cells = (
        windows.table.groupBy(cell_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    cells = np.zeros(1 << n_index_bits, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bits are all set in the filter."""
    cell_values = cells.take((hashes >> (65 - len(cells).bit_length())).view(np.int64))
    indices = np.flatnonzero(cell_values != 0)
    for shift in _BLOOM_HASH_SHIFTS:
        indices = indices[
            cell_values[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices
