"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Intermediate column names used internally by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """row document verdict host lines kept of_page of_host line_hash id id_hash
    text_hash node component leads count n hash position original judged stretch start draw within
    block part _salt _slot with.dot""".split()
)


def generate_text(seed, n_words, vocabulary=3000):
    """Generate sentences of synthetic lowercase words with a long-tailed frequency distribution."""
    rng = random.Random(seed)

    def generate_word():
        word_id = int(vocabulary ** rng.random())
        return "".join(
            "bdfgklmnpr"[int(digit)] + "aeiou"[word_id % 5] for digit in str(word_id)
        )

    return " ".join(
        generate_word() + ("." if rng.random() < 0.12 else "") for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "It's 3.5 o'clock, they'LL say:  'tis   so!\n\n\n  Indented\ttab \n end \n",
    "ÉCOLE école Straße İstanbul naïve e\u0301 Привет 你好，世界 🙂🙂 👩\u200d👩\u200d👧",
    "no\u00a0 break \u00a0space\u2003 em\u3000 \u2028\nline\u0085 next \x1c\x1d file\x00 nul",
    "a <|endoftext|> b",
    "x" * 20_000,
    generate_text("long", 60_000),
]


def edge_case_rows():
    """Return rows with edge-case texts, a duplicate row, a duplicate ID and nulls in each column."""
    rows = [(10 * i - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2**62, generate_text(1, 80))] * 2 + [
        (7, generate_text(2, 60)),
        (7, generate_text(3, 60)),
    ]
    full_rows = [
        (doc_id, text, "en", "site", text and len(text) or 0) for doc_id, text in rows
    ]
    return [*full_rows, (None, generate_text(4, 70), None, None, None), (None,) * 5]


def make_arrow_table(rows, schema=DOCUMENTS):
    """Build an Arrow table from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, rows, table_name="documents"):
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[table_name]))


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def write_folder(folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder, table_name, *columns):
    rows = pq.read_table(
        Path(folder, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def row_multiset(df):
    """Collect the DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))
