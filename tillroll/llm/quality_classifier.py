"""A fastText-style quality classifier using learned subword embeddings.

A text is represented by the mean embedding of its words, word bigrams and character n-grams, all
hashed into one table. A softmax layer produces the score. Both layers are trained by stochastic
gradient descent (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016).

Training uses a bounded sample of labelled texts. Scoring reads each text in full, with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, octet_length

from tillroll.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tillroll.llm.documents import digest, sanitize_text
from tillroll.llm.workers import make_text_udf
from tillroll.operators.skew import aggregate_by_key

THRESHOLD = 0.7
MAX_EXAMPLES = 4_000
MAX_EXAMPLE_BYTES = 10 << 20

_HASH_BITS = 18
_EMBEDDING_DIM = 16
_MAX_NGRAM_LENGTH = 4
_LEARNING_RATE = 0.2

# Small samples train for more epochs, within these bounds, to reach the target number of steps.
_EPOCH_BOUNDS = (5, 100)
_TARGET_STEPS = 5_000

# Texts larger than this fraction of the byte budget are sampled last, and only if they still fit.
_OVERSIZED_FRACTION = 0.02

# All bigrams of a repeated word share this hash, so the learned embedding generalizes across words.
_REPEATED_WORD_FEATURE = np.uint64(1)


@dataclass(frozen=True)
class QualityModel:
    """The embedding table and the softmax layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for `text`, which must not be null."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        margins = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )
        bias = float(self.bias[1] - self.bias[0])
        score_udf = make_text_udf(
            spark, lambda texts: _score_texts(texts, margins.value, bias), "double"
        )
        return score_udf(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> QualityModel:
    """Fit a model to the texts whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Other labels are ignored, and conflicting ones are averaged. Sampling is by text hash, so it
    does not depend on row order. The sample contains up to `max_examples` distinct, untruncated
    texts totalling at most `max_bytes`. Very long texts are sampled last so they cannot crowd out
    the rest. With no training examples there is no evidence of low quality, so every text scores 1.
    """
    examples = _sample_training_examples(docs, labels, max_examples, max_bytes)
    texts = examples["text"].combine_chunks()
    bags = [_Features.of(texts[row : row + 1]).bag() for row in range(len(texts))]
    return _fit_sgd(bags, examples["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score` (0 to 1). Texts with no words use only the bias."""
    return docs.select(
        "doc_id", model.score(docs.sparkSession, sanitize_text()).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, sanitize_text()) >= threshold)


@dataclass(frozen=True)
class _Features:
    """Hashed features for a batch of texts, as indices into the embedding table.

    Attributes:
        subwords: Embedding indices of each distinct word and its character n-grams.
        subword_owners: The distinct word ID for each entry in `subwords`.
        pairs: For each word occurrence, the embedding index of its bigram with the previous word.
    """

    words: Words
    subwords: np.ndarray
    subword_owners: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        words = Words.of(texts)
        word_hashes = words.hashes()
        subword_hashes = [word_hashes]
        subword_word_ids = [np.arange(len(word_hashes))]

        padded_words = pc.binary_join_element_wise(" ", words.distinct, " ", "")
        code_points = np.frombuffer(
            to_byte_buffer(padded_words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        word_ids = offsets_to_segment_ids(
            lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
        )
        ngram_hashes = code_points.astype(np.uint64)
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + code_points[offset:]
            within_word = word_ids[:-offset] == word_ids[offset:]
            subword_hashes.append(ngram_hashes[within_word])
            subword_word_ids.append(word_ids[offset:][within_word])

        current = word_hashes[words.ids]
        previous = np.concatenate([np.zeros(1, np.uint64), current])
        previous[words.offsets] = 0
        bigram_hashes = np.where(
            previous[:-1] == current,
            _REPEATED_WORD_FEATURE,
            previous[:-1] * HASH_MULTIPLIER + current,
        )
        subword_indices = np.concatenate(list(map(_embedding_indices, subword_hashes)))
        return cls(
            words,
            subword_indices,
            np.concatenate(subword_word_ids),
            _embedding_indices(bigram_hashes),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per embedding index, over each text's features."""
        word_sums = np.bincount(self.subword_owners, values[self.subwords])
        position_sums = word_sums[self.words.ids] + values[self.pairs]
        return np.bincount(
            offsets_to_segment_ids(self.words.offsets),
            position_sums,
            len(self.words.offsets) - 1,
        )

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a single text's distinct embedding indices and their relative frequencies."""
        counts = np.append(
            np.bincount(self.words.ids)[self.subword_owners], np.ones(len(self.pairs))
        )
        indices, inverse = np.unique(
            np.append(self.subwords, self.pairs), return_inverse=True
        )
        return indices, (np.bincount(inverse, counts) / max(counts.sum(), 1)).astype(
            np.float32
        )


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> np.uint64(64 - _HASH_BITS)).astype(np.int32)


def _score_texts(texts: pa.Array, margins: np.ndarray, bias: float) -> pa.Array:
    features = _Features.of(texts)
    logits = (
        features.sums(margins) / np.maximum(features.sums(np.ones_like(margins)), 1)
        + bias
    )
    return pa.array((1 + np.tanh(logits / 2)) / 2)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Return sampled `text` and `quality` rows, selected before any text is shuffled."""
    valid_labels = labels.filter(col("quality").isin(0, 1))
    quality_by_id = aggregate_by_key(
        valid_labels, ["doc_id"], avg("quality").alias("quality")
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("digest", digest(col("text")))
    text_metadata = texts.select("doc_id", "digest", octet_length("text").alias("size"))
    quality_by_digest = (
        text_metadata.join(quality_by_id, "doc_id")
        .groupBy("digest", "size")
        .agg(avg("quality"))
    )

    candidates = quality_by_digest.orderBy("digest").take(max_examples)
    candidates.sort(
        key=lambda candidate: candidate.size > _OVERSIZED_FRACTION * max_bytes
    )
    sample = {"digest": [], "quality": []}
    for text_digest, size, quality in candidates:
        if size <= max_bytes:
            max_bytes -= size
            sample["digest"].append(text_digest)
            sample["quality"].append(quality)
    schema = pa.schema({"digest": pa.binary(), "quality": pa.float64()})
    sampled_labels = docs.sparkSession.createDataFrame(pa.table(sample, schema))
    examples = texts.drop("doc_id").join(broadcast(sampled_labels), "digest").distinct()
    return examples.toArrow().sort_by("digest")


def _fit_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> QualityModel:
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _HASH_BITS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(0, _EMBEDDING_DIM**-0.5, (2, _EMBEDDING_DIM)).astype(
        np.float32
    )
    if not bags:
        return QualityModel(embeddings, output_weights, np.array([0, np.inf]))

    bias = np.zeros(2, np.float32)
    targets = np.stack([1 - labels, labels], axis=1).astype(np.float32)
    epochs = np.clip(math.ceil(_TARGET_STEPS / len(bags)), *_EPOCH_BOUNDS)
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(example_order):
        learning_rate = _LEARNING_RATE * (1 - step / len(example_order))
        indices, frequencies = bags[example_index]
        vectors = embeddings.take(indices, axis=0)
        mean_embedding = frequencies @ vectors
        logits = output_weights @ mean_embedding + bias
        exp_logits = np.exp(logits - logits.max())
        error = learning_rate * (exp_logits / exp_logits.sum() - targets[example_index])
        if len(indices):
            # Scale the update so the mean embedding's step size is independent of text length.
            embeddings[indices] = vectors - np.outer(
                frequencies / (frequencies @ frequencies), error @ output_weights
            )
        output_weights -= np.outer(error, mean_embedding)
        bias -= error
    return QualityModel(embeddings, output_weights, bias)
