"""Toxicity detection by multiple-instance learning: train on documents, flag sentences.

A logistic model scores each sentence from its words and word stems, and a document is toxic if any
of its sentences is (noisy-or). Weights are non-negative, so harmless text cannot mask an offending
sentence. A sentence with no weighted features contributes nothing to the score, so length alone
never makes a text toxic.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tabstack.llm.batches import (
    WorkerCache,
    Ragged,
    iter_chunks,
    apply_in_chunks,
    to_utf8_bytes,
)
from tabstack.llm.noisy_or import Bags, NoisyOr, chance, fit_noisy_or
from tabstack.llm.rows import unpack_rows
from tabstack.llm.words import WordEncoder
from tabstack.operators.lookup import lookup
from tabstack.sources.sinks import write_table
from tabstack.workspace import stage_to_parquet

_WORD_PATTERN = re.compile(r"[^\W_]+")
_STEM_LENGTH = 5
# Critical value of the G statistic at p = 0.01.
_MIN_ASSOCIATION = 6.63
# In a large sample even common words are significant, so also require twice the frequency.
_MIN_LOG_RATIO = math.log(2)
_PREDICTION_TYPE = (
    "struct<score double, offending array<struct<start int, end int, score double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected word and stem features, and the noisy-or model fitted on them."""

    features: np.ndarray
    noisy_or: NoisyOr

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_documents: int = 40_000,
        max_bytes: int = 128 * 1024 * 1024,
        max_features: int = 8192,
        penalty: float = 4.0,
    ) -> "ToxicityModel":
        """Train on a sample of at most ``max_documents`` distinct texts and ``max_bytes`` bytes.

        Texts are sampled and deduplicated by hash; a text is toxic if any of its duplicates is.
        Null or empty texts, null ids and labels other than 0 and 1 are excluded from training.
        Unless the sample contains both classes, every text scores 0.

        Each weight is regularised by ``penalty`` divided by its feature's G statistic, so features
        that may co-occur with toxic texts by chance are penalised more than well-supported ones.
        """
        examples = _join_texts_with_labels(docs, labels, id_column, text, label)
        sample, n_clean, n_toxic = _bounded_sample(examples, max_documents, max_bytes)
        if not n_clean or not n_toxic:
            return cls(np.zeros(0, np.int64), NoisyOr(-np.inf, -np.inf, np.zeros(0)))
        extractor = _create_feature_extractor(docs.sparkSession)
        feature_stats = _select_discriminative_features(
            sample, extractor, n_clean, n_toxic, max_features
        )
        features, log_ratio, g_statistic = (
            column.to_numpy() for column in feature_stats.columns
        )
        model = fit_noisy_or(
            _build_feature_bags(sample, extractor, features),
            log_ratio,
            penalty / g_statistic,
        )
        is_active = model.weights > 0
        return cls(
            features[is_active], model._replace(weights=model.weights[is_active])
        )

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and its ``offending`` sentences.

        Offending sentences are those that reach the threshold or, if only the document as a whole
        does, the highest-scoring ones. Each has a ``score`` and 0-based ``start`` and ``end``
        character offsets. A null or empty text has none and scores only the small leak probability.
        Each row is scored in full, independently and without a shuffle, so duplicate rows get the
        same score and empty input gives empty output. Other columns pass through unless their names
        collide with the new ones.
        """
        extractor = _create_feature_extractor(docs.sparkSession)
        features = self.features
        model = self.noisy_or

        def predict(texts: pa.Array) -> pa.Array:
            return _score_toxicity(
                Ragged.of_binary(texts), extractor.get(), features, model, threshold
            )

        prediction = apply_in_chunks(predict, to_utf8_bytes(text), _PREDICTION_TYPE)
        scored_df = docs.select(F.struct("*").alias("row"), prediction.alias("verdict"))
        return unpack_rows(
            scored_df, {name: F.col("verdict")[name] for name in ("score", "offending")}
        )

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        packed_df = docs.select(
            F.struct("*").alias("document"), F.col(text).alias("text")
        )
        return (
            self.score(packed_df).where(F.col("score") < threshold).select("document.*")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        row = {"features": self.features, **self.noisy_or._asdict()}
        write_table(spark.createDataFrame(pa.Table.from_pylist([row])), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        row = spark.read.parquet(path).first()
        model = NoisyOr(row.leak, row.bias, np.array(row.weights, float))
        return cls(np.array(row.features, np.int64), model)


def _score_toxicity(
    texts: Ragged,
    encoder: WordEncoder,
    features: np.ndarray,
    model: NoisyOr,
    threshold: float,
) -> pa.StructArray:
    sentences = _Sentences.of(texts)
    text_ids = sentences.text_numbers
    sentence_ids, feature_ids = sentences.holding(features, encoder)
    has_features = np.bincount(sentence_ids, minlength=len(text_ids)) > 0
    hazards = has_features * model.instance_hazards(
        sentence_ids, feature_ids, len(text_ids)
    )
    scores = chance(model.bag_hazards(text_ids, hazards, len(texts)))

    max_hazards = np.zeros(len(texts))
    np.maximum.at(max_hazards, text_ids, hazards)
    is_most_toxic = (
        has_features
        & (hazards == max_hazards[text_ids])
        & (scores[text_ids] >= threshold)
    )
    flagged_ids = np.flatnonzero(is_most_toxic | (chance(hazards) >= threshold))
    bounds = sentences.character_spans(flagged_ids)
    spans = pa.StructArray.from_arrays(
        [*bounds, chance(hazards[flagged_ids])], ["start", "end", "score"]
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(flagged_ids, sentences.first), spans
    )
    return pa.StructArray.from_arrays([scores, spans_by_text], ["score", "offending"])


class _Sentences(NamedTuple):
    """Sentence bytes for a batch of texts, with the index of each text's first sentence."""

    data: Ragged
    first: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "_Sentences":
        """Split texts before each line feed and before each space that follows one of ``.!?``."""
        prev_byte = texts.values[:-1]
        next_byte = texts.values[1:]
        is_terminator = (
            (prev_byte == ord(".")) | (prev_byte == ord("!")) | (prev_byte == ord("?"))
        )
        ends = (
            np.flatnonzero(
                is_terminator & (next_byte == ord(" ")) | (next_byte == ord("\n"))
            )
            + 1
        )
        offsets = np.union1d(ends, texts.offsets)
        return cls(
            Ragged(texts.values, offsets), np.searchsorted(offsets, texts.offsets)
        )

    @property
    def text_numbers(self) -> np.ndarray:
        return np.arange(len(self.first) - 1).repeat(np.diff(self.first))

    def holding(
        self, features: np.ndarray, encoder: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, feature index) pairs for occurrences of ``features``."""
        hashes = encoder(self.data)
        feature_ids = (
            pc.index_in(hashes.values, pa.array(features)).fill_null(-1).to_numpy()
        )
        matches = Ragged(feature_ids, hashes.offsets).where(feature_ids >= 0)
        return _distinct_pairs(matches.row_numbers, matches.values)

    def character_spans(
        self, sentence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's character span within its text, excluding the leading separator."""
        data = self.data.values
        offsets = self.data.offsets
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_offsets, byte_offset)
            for byte_offset in (
                offsets[self.first[self.text_numbers[sentence_ids]]],
                offsets[sentence_ids] + (data[offsets[sentence_ids]] <= ord(" ")),
                offsets[sentence_ids + 1],
            )
        )
        return (start - text_start).astype(np.int32), (end - text_start).astype(
            np.int32
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _hash_word_features(word: bytes) -> bytes:
    hashes = b""
    for token in _WORD_PATTERN.findall(word.decode(errors="replace").casefold()):
        hashes += xxh64_digest(token.encode())
        if len(token) >= _STEM_LENGTH:
            hashes += xxh64_digest(f"{token[:_STEM_LENGTH]}-".encode())
    return hashes


def _create_feature_extractor(spark: SparkSession) -> WorkerCache[WordEncoder]:
    def build_encoder(_) -> WordEncoder:
        return WordEncoder(
            lambda words: list(map(_hash_word_features, words)), np.int64
        )

    return WorkerCache(spark, build_encoder)


def _join_texts_with_labels(
    docs: DataFrame, labels: DataFrame, id_column: str, text: str, label: str
) -> DataFrame:
    label_value = F.col(label).try_cast("double")
    labels_by_id = labels.where(label_value.isin(0, 1)).groupBy(
        F.col(id_column).alias("id")
    )
    texts_df = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text).alias("text")
    )
    labelled_df = lookup(
        texts_df,
        labels_by_id.agg(F.bool_or(label_value == 1).alias("is_toxic")),
        ["id"],
        "inner",
    )
    return labelled_df.where(F.length("text") > 0).withColumn(
        "text_hash", F.xxhash64("text")
    )


def _bounded_sample(
    examples: DataFrame, max_documents: int, max_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the distinct texts with the smallest hashes, and their clean and toxic counts."""
    distinct_df = examples.groupBy("text_hash").agg(
        F.max(F.length("text")).alias("n_bytes"),
        F.bool_or("is_toxic").alias("is_toxic"),
    )
    eligible_df = distinct_df.where(F.col("n_bytes") <= max_bytes)
    selected = eligible_df.orderBy("text_hash").limit(max_documents).toArrow()
    selected = selected.filter(np.cumsum(selected["n_bytes"].to_numpy()) <= max_bytes)
    n_toxic = pc.sum(selected["is_toxic"], min_count=0).as_py()

    spark = examples.sparkSession
    keys_df = F.broadcast(
        spark.createDataFrame(selected.select(["text_hash", "is_toxic"]))
    )
    sample = (
        examples.drop("id", "is_toxic")
        .join(keys_df, "text_hash")
        .dropDuplicates(["text_hash"])
    )
    return stage_to_parquet(sample), len(selected) - n_toxic, n_toxic


def _map_sample_batches(
    sample: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(chunk)) for chunk in iter_chunks(batches, "text"))

    return sample.mapInArrow(map_partition, schema)


def _select_discriminative_features(
    sample: DataFrame,
    extractor: WorkerCache,
    n_clean: int,
    n_toxic: int,
    max_features: int,
) -> pa.Table:
    """Return the features most associated with toxic texts, with log ratios and G statistics."""

    def count_document_frequencies(chunk: pa.RecordBatch) -> dict:
        hashes = extractor.get()(Ragged.of_binary(chunk["text"]))
        encoded = pa.array(hashes.values).dictionary_encode()
        text_ids, feature_ids = _distinct_pairs(
            hashes.row_numbers, encoded.indices.to_numpy()
        )
        is_toxic = np.asarray(chunk["is_toxic"])[text_ids]
        n_features = len(encoded.dictionary)
        return {
            "feature": encoded.dictionary,
            "toxic": np.bincount(feature_ids[is_toxic], minlength=n_features),
            "clean": np.bincount(feature_ids[~is_toxic], minlength=n_features),
        }

    counts_df = _map_sample_batches(
        sample, count_document_frequencies, "feature bigint, toxic bigint, clean bigint"
    )
    counts_df = counts_df.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    log_ratio = F.log(toxic / n_toxic) - F.log((clean + 0.5) / (n_clean + 0.5))
    is_significant = (log_ratio > _MIN_LOG_RATIO) & (g_statistic > _MIN_ASSOCIATION)
    significant_df = counts_df.where((toxic > 1) & is_significant)
    top_df = significant_df.orderBy(g_statistic.desc(), "feature").limit(max_features)
    return top_df.select(
        "feature", log_ratio.alias("log_ratio"), g_statistic.alias("g")
    ).toArrow()


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of the toxic and clean counts under their observed proportions."""
    terms = [
        F.when(n > 0, n * F.log(n / (toxic + clean))).otherwise(0)
        for n in (toxic, clean)
    ]
    return terms[0] + terms[1]


def _build_feature_bags(
    sample: DataFrame, extractor: WorkerCache, features: np.ndarray
) -> Bags:
    """Build one bag per sampled text from the selected features in each of its sentences."""

    def extract_features(chunk: pa.RecordBatch) -> dict:
        sentences = _Sentences.of(Ragged.of_binary(chunk["text"]))
        sentence_ids, feature_ids = sentences.holding(features, extractor.get())
        matched_sentence_ids, n_features = np.unique(sentence_ids, return_counts=True)
        sizes = Ragged(
            n_features.astype(np.int32),
            np.searchsorted(matched_sentence_ids, sentences.first),
        )
        entries = Ragged(
            feature_ids.astype(np.int32), np.searchsorted(sentence_ids, sentences.first)
        )
        return {
            "text_hash": chunk["text_hash"],
            "is_toxic": chunk["is_toxic"],
            "n_plain": np.diff(sentences.first) - sizes.lengths,
            "sizes": sizes.to_lists(),
            "entries": entries.to_lists(),
        }

    schema = "text_hash long, is_toxic boolean, n_plain long, sizes array<int>, entries array<int>"
    table = (
        _map_sample_batches(sample, extract_features, schema)
        .toArrow()
        .sort_by("text_hash")
    )
    sizes, entries = (
        Ragged.of_lists(table[name].combine_chunks()) for name in ("sizes", "entries")
    )
    return Bags(
        label=table["is_toxic"].to_numpy(),
        n_featureless=table["n_plain"].to_numpy(),
        bag_of_instance=sizes.row_numbers,
        instance_of_entry=np.arange(len(sizes.values)).repeat(sizes.values),
        feature_of_entry=entries.values.astype(np.intp),
    )
