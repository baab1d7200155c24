import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabstack.llm import automaton, queries
from tabstack.llm.language_model import score_texts
from tabstack.llm.ngrams import TextBlock
from tests.llm import corpus
from tests.support import assert_same_rows


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_scores(rows, order):
    """Score texts directly from the interpolated n-gram formula, without states or failure arcs."""

    def extract_ngrams(text):
        tokens = ["start", *reference_tokenize(text)]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    counts, context_counts = Counter(), Counter()
    for ngram in (
        gram
        for _, text, is_training in rows
        if is_training
        for gram in extract_ngrams(text)
    ):
        counts.update(ngram[start:] for start in range(len(ngram)))
        context_counts.update(ngram[start:-1] for start in range(len(ngram)))
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def compute_probability(ngram):
        context_count = context_counts[ngram[:-1]]
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (context_count + vocab_size + 1)
        prior = (
            automaton.PRIOR_SCALE * max(context_count, 1) ** automaton.PRIOR_EXPONENT
        )
        return (counts[ngram] + prior * compute_probability(ngram[1:])) / (
            context_count + prior
        )

    return [
        (
            row[0],
            sum(
                math.log10(compute_probability(ngram))
                for ngram in extract_ngrams(row[1])
            ),
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 10**6), (2, 1), (3, 2000), (5, 10**6)]
)
def test_automaton_scores_match_reference_model(spark, order, block_bytes):
    rows = [row[:2] for row in corpus.edge_case_rows()]
    rows += [(100 + n, corpus.generate_text(n, n, vocabulary=12)) for n in range(60)]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows)
    ).repartition(3)
    scores_df = score_texts(
        docs_df, F.col("doc_id") % 4 != 0, order, block_bytes=block_bytes
    )
    expected = reference_scores(
        [(doc_id, text, bool(doc_id and doc_id % 4)) for doc_id, text in rows], order
    )
    assert_same_rows(scores_df.select("doc_id", "score").collect(), expected)


def test_probabilities_sum_to_one_for_every_reachable_state():
    texts = [corpus.generate_text(n, 40, vocabulary=9) for n in range(5)] + [
        "",
        "unknown",
    ]
    block = TextBlock.of(pa.array(texts))
    levels = list(
        block.levels(np.array([text != "unknown" for text in texts]), order=3)
    )
    counts = [level.count.astype(np.int64) for level in levels]
    totals = automaton.TokenTotals(counts[0].sum(), np.count_nonzero(counts[0]))
    model = automaton.BackoffAutomaton.of(levels, counts, totals)

    word_ids = np.arange(len(block.keys))
    visited = set()
    pending = {model.start}
    while pending:
        visited.add(state := pending.pop())
        next_states, log_probs = model.advance(np.full(len(word_ids), state), word_ids)
        assert (10**log_probs).sum() == pytest.approx(1)
        pending |= set(next_states.tolist()) - visited
    assert automaton.ROOT in visited and len(visited) > len(word_ids)


def test_held_out_text_scores_higher_in_training_word_order(spark):
    # Synthetic test sentence.
    sentence = "the cat sat on the warm mat"
    rows = [(n, sentence) for n in range(20)] + [
        (-1, sentence),
        (-2, " ".join(sorted(sentence.split()))),
    ]
    scores_df = score_texts(corpus.make_dataframe(spark, rows), F.col("doc_id") >= 0)
    shuffled, ordered = (
        scores_df.where(~F.col("is_training")).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score > shuffled.score


def test_all_tokens_are_unknown_without_training_data(awkward_docs):
    scores_df = score_texts(awkward_docs, F.lit(None).cast("boolean"))
    assert set(
        corpus.row_multiset(scores_df.select("n_known", "train_tokens", "score"))
    ) == {(0, 0, 0.0)}


def test_query_counts_tokens_across_all_training_texts(spark, any_dir):
    rows = [
        (
            doc_id,
            doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2,
            reference_tokenize(text),
        )
        for doc_id, text in corpus.read_rows(any_dir, "documents", "doc_id", "text")
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    n_tokens = counts.total()

    def compute_expected_stats(tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            n_tokens,
            base_score,
        )

    actual = queries.language_model_scores(spark, any_dir).drop("score").collect()
    assert_same_rows(
        actual,
        [
            (doc_id, held_out, *compute_expected_stats(tokens))
            for doc_id, held_out, tokens in rows
        ],
    )
