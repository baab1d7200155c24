import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstack.llm import queries
from tabstack.llm.noisy_or import Bags, NoisyOr, log_loss_gradient
from tabstack.llm.toxicity import ToxicityModel
from tests.llm import corpus

# The insults and the surrounding texts are synthetic test data.
INSULTS = ["zorblat", "snarfhead", "quib", "würgling"]


def labelled(doc_id):
    rng = random.Random(doc_id)
    words = corpus.generate_text(doc_id, rng.randint(20, 300)).split()
    is_toxic = doc_id % 4 == 0
    for _ in range(is_toxic * rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return doc_id, " ".join(words), int(is_toxic)


ROWS = [labelled(doc_id) for doc_id in range(600)]


@pytest.fixture(scope="module")
def tables(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, [row[:2] for row in ROWS])
    )
    return docs, corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, [row[::2] for row in ROWS], "labels")
    )


@pytest.fixture(scope="module")
def model(tables):
    return ToxicityModel.fit(*tables)


@pytest.mark.parametrize("noticed", [1.0, 0.5])
def test_noisy_or_gradient_matches_finite_differences(noticed):
    sentences = [[[0], [], [0, 1]], [[1], []], [[], [], []]]
    sparse_fields = (
        [True, False, True],
        [1, 1, 3],
        [0, 0, 1],
        [0, 1, 1, 2],
        [0, 0, 1, 1],
    )
    bags = Bags(*map(np.array, sparse_fields))

    def log_loss(params):
        total = 0
        for label, bag in zip(bags.label, sentences):
            logits = [
                params[0],
                *[params[1] + sum(params[2:][features]) for features in bag],
            ]
            detection_probs = [
                1,
                *[noticed if label and features else 1 for features in bag],
            ]
            clean_prob = math.prod(
                1 - prob / (1 + math.exp(-z))
                for prob, z in zip(detection_probs, logits)
            )
            total -= math.log(1 - clean_prob if label else clean_prob)
        return total

    params = np.array([-3.0, -2.0, 1.5, 0.5])
    numerical_gradient = [
        (log_loss(params + step) - log_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert log_loss_gradient(
        NoisyOr(*params[:2], params[2:]), bags, noticed
    ) == pytest.approx(numerical_gradient)


def test_learns_insult_that_only_cooccurs_with_more_frequent_insult(spark):
    def make_text(doc_id):
        insults = " Zorblat." * (doc_id % 4 == 0) + " Quib." * (doc_id % 8 == 0)
        return f"{corpus.generate_text(doc_id, 40)}.{insults}"

    docs = corpus.make_dataframe(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    )
    labels = corpus.make_dataframe(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)], "labels"
    )
    scored_df = ToxicityModel.fit(docs, labels).score(
        corpus.make_dataframe(spark, [(1, "such a quib")])
    )
    assert scored_df.first().score > 0.9


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, tmp_path_factory
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def compute_scores(labels):
        tables = {"documents": [row[:2] for row in ROWS], "labels": labels}
        input_dir = corpus.write_folder(tmp_path_factory.mktemp("toxic"), **tables)
        return queries.toxicity_scores(spark, input_dir).orderBy("doc_id").collect()

    scored_rows = compute_scores([row[::2] for row in ROWS])
    assert [row.held_out for row in scored_rows] == [
        is_held_out(row[0]) for row in ROWS
    ]
    is_correct = [
        row.predicted == ROWS[row.doc_id][2] for row in scored_rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.98
    assert (
        compute_scores(
            [(doc_id, label ^ is_held_out(doc_id)) for doc_id, _, label in ROWS]
        )
        == scored_rows
    )


def test_locates_toxic_sentences_in_long_text(spark, model):
    filler = corpus.generate_text("filler", 30_000)
    texts = [f"Ünë 🙂 ba. You ZORBLAT! {filler}\nsuch a würgling", filler]
    toxic, clean = model.score(corpus.make_dataframe(spark, enumerate(texts))).collect()
    sentences = [toxic.text[span.start : span.end] for span in toxic.offending]
    assert sentences == ["You ZORBLAT!", "such a würgling"]
    assert toxic.score > 0.9 and clean.score < 0.5 and clean.offending == []


def test_edge_case_rows_are_scored_and_preserved(model, awkward_docs):
    scored_df = model.score(awkward_docs.withColumn("score", F.lit("replaced")))
    assert all(0 <= row.score < 0.5 for row in scored_df.collect())
    assert corpus.row_multiset(
        scored_df.drop("score", "offending")
    ) == corpus.row_multiset(awkward_docs)
    assert corpus.row_multiset(model.drop_toxic(awkward_docs)) == corpus.row_multiset(
        awkward_docs
    )


def test_every_document_gets_a_score(spark, any_dir):
    rows = queries.toxicity_scores(spark, any_dir).collect()
    assert len(rows) == len(corpus.read_rows(any_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_training_sample_is_independent_of_duplicates_and_partitioning(tables):
    docs, labels = tables
    baseline_model = ToxicityModel.fit(docs, labels, max_documents=200)
    model_with_duplicates = ToxicityModel.fit(
        docs.union(docs).repartition(5), labels, max_documents=200
    )
    assert np.array_equal(baseline_model.features, model_with_duplicates.features)
    assert np.array_equal(
        baseline_model.noisy_or.weights, model_with_duplicates.noisy_or.weights
    )
    assert not len(ToxicityModel.fit(docs, labels, max_bytes=10).features)


def test_save_and_load_preserves_scores(spark, model, tables, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.score(tables[0]).collect() == model.score(tables[0]).collect()
