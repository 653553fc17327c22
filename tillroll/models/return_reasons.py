"""Predict return reasons from free-text notes to impute missing values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    first,
    lit,
    log,
    log1p,
    sha2,
    sort_array,
    split,
    unhex,
)

from tillroll.functions.numbers import round_total
from tillroll.functions.text import folded_label, trim_spaces
from tillroll.operators.partitioning import repartition_across_cores
from tillroll.operators.ranking import most_frequent
from tillroll.operators.skew import aggregate_by_key
from tillroll.plans import notes
from tillroll.schemas import LINE_KEY
from tillroll.storage.workspace import materialize, materialize_with_aggregate

# Additive smoothing: the pseudocount for a word never observed with a given reason.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class ReasonModel:
    """Naive Bayes classifier over note words, stored as a table to support any number of reasons.

    Attributes:
        weights: One row per observed (`word`, `reason`) pair, with the word's log-likelihood
            `gain` over an `unseen` word and the reason's log `prior`.
        usual_reason: Most frequent reason, used as the fallback for notes with no in-vocabulary
            words. None if the training set was empty.
    """

    weights: DataFrame
    usual_reason: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ReasonModel":
        """Fit the model on rows with `notes` and a `stated_reason`."""
        train_df = repartition_across_cores(train_df).withColumnRenamed(
            "stated_reason", "reason"
        )
        tokens = train_df.select("reason", explode(_words()).alias("word"))
        word_counts, vocab_size = materialize_with_aggregate(
            tokens.groupBy("reason", "word").count(), count_distinct("word")
        )
        reason_counts, fallback_reason = materialize_with_aggregate(
            train_df.groupBy("reason").count(), most_frequent("reason", "count")
        )
        unseen_log_prob = log(
            _SMOOTHING / (F.sum("count") + _SMOOTHING * vocab_size)
        ).alias("unseen")
        weights = (
            word_counts.select(
                "word", "reason", log1p(col("count") / _SMOOTHING).alias("gain")
            )
            .join(aggregate_by_key(word_counts, ["reason"], unseen_log_prob), "reason")
            .join(reason_counts.select("reason", log("count").alias("prior")), "reason")
        )
        return cls(materialize(weights), fallback_reason)

    def predict(self, returns: DataFrame) -> DataFrame:
        """Add `predicted_reason`: the most likely reason among those sharing a word with the notes.

        Each distinct set of words is scored only once.
        """
        words_hash = unhex(sha2(array_join("words", " "), 256))
        tokenized = (
            repartition_across_cores(returns)
            .withColumn("words", _words())
            .withColumn("wording", words_hash)
        )
        tokenized = materialize(tokenized)
        tokens = (
            tokenized.select("wording", "words")
            .distinct()
            .withColumn("word", explode("words"))
        )
        known_tokens = tokens.drop("words").join(
            aggregate_by_key(self.weights, ["word"]), "word", "left_semi"
        )
        with_counts = known_tokens.join(
            aggregate_by_key(known_tokens, ["wording"], count("*").alias("known")),
            "wording",
        )
        score = first(col("prior") + col("known") * col("unseen")) + F.sum("gain")
        candidates = with_counts.join(self.weights, "word").groupBy("wording", "reason")
        top_reason = most_frequent("reason", "score").alias("likeliest")
        predictions = aggregate_by_key(
            candidates.agg(round_total(score).alias("score")), ["wording"], top_reason
        )
        predicted_reason = coalesce("likeliest", lit(self.usual_reason)).alias(
            "predicted_reason"
        )
        return tokenized.join(predictions, "wording", "left").select(
            *returns.columns, predicted_reason
        )


def return_reason_model(returns: DataFrame, year: int) -> DataFrame:
    """Train on labeled returns before `year` and predict all other returns that have notes."""
    with_notes = returns.filter(trim_spaces(col("notes")) != "").withColumn(
        "stated_reason", folded_label(col("return_reason"))
    )
    is_training = (F.year("received_at") < year) & col("stated_reason").isNotNull()
    predictions = ReasonModel.fit(with_notes.filter(is_training)).predict(
        with_notes.filter(~is_training)
    )
    return predictions.select(
        *LINE_KEY, "received_at", "stated_reason", "predicted_reason"
    )


def _words() -> Column:
    words = split(concat_ws(" ", notes.clauses(col("notes"))), " ")
    return sort_array(array_distinct(words))
