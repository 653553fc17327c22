"""Extract recurring themes from return notes, such as 'loose hinge' under the reason 'defective'.

A theme is a frequent phrase, and each note is assigned its highest-scoring one. Boilerplate is
just as frequent, but its distribution of stated reasons matches that of all notes. Stated reasons,
where available, are therefore used to penalize boilerplate and to label the themes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    try_divide,
    unhex,
    when,
)

from tillroll.functions.numbers import round_total, sum_or_zero
from tillroll.functions.text import folded_label
from tillroll.operators.cleaning import require_not_null
from tillroll.operators.partitioning import repartition_across_cores
from tillroll.operators.ranking import most_frequent
from tillroll.operators.skew import aggregate_by_key
from tillroll.plans import notes
from tillroll.storage.workspace import materialize, materialize_with_aggregate

# Phrases below this specificity are treated as boilerplate. Specificity is 1 if a phrase occurs
# with a single reason, however common, and 0 if its reason distribution matches that of all notes.
_MIN_SPECIFICITY = 0.25


def return_note_themes(
    returns: DataFrame,
    min_share: float = 0.001,
    min_notes: int = 10,
    max_phrase_words: int = 8,
) -> DataFrame:
    """Return one row per theme, plus a null-theme row for notes without a theme.

    Each row has the note count (`notes`), its `share` of all notes containing words, the
    `main_reason` and its share of the theme's stated reasons, and the first and last received
    times. A theme must occur in at least `min_notes` notes and `min_share` of all notes. Recurring
    phrases longer than `max_phrase_words` are represented by an n-gram of that length.
    """
    non_empty_count = sum_or_zero(when(size("clauses") > 0, col("notes")))
    note_groups, total_notes = materialize_with_aggregate(
        _group_notes_by_wording(returns), non_empty_count
    )
    note_clauses = note_groups.withColumn("clause", explode("clauses")).drop("clauses")
    clause_themes = _select_best_phrases(
        note_clauses, max(min_notes, total_notes * min_share), max_phrase_words
    )
    note_themes = (
        note_clauses.join(clause_themes, "clause", "left")
        .groupBy(*note_clauses.drop("clause").columns)
        .agg(F.max("best")["phrase"].alias("theme"))
    )
    by_reason = note_themes.groupBy("theme", "reason").agg(*_note_aggregates())
    labeled_count = when(col("reason").isNotNull(), col("notes"))
    note_count, *received_range = _note_aggregates()
    return by_reason.groupBy("theme").agg(
        note_count,
        (F.sum("notes") / lit(total_notes)).alias("share"),
        most_frequent("reason", "notes").alias("main_reason"),
        (F.max(labeled_count) / F.sum(labeled_count)).alias("main_reason_share"),
        *received_range,
    )


def _group_notes_by_wording(returns: DataFrame) -> DataFrame:
    """Aggregate notes by clauses and reason, adding a hash of the clauses as `wording`."""
    parsed_notes = repartition_across_cores(
        require_not_null(returns, ["notes"])
    ).select(
        array_distinct(notes.clauses(col("notes"))).alias("clauses"),
        folded_label(col("return_reason")).alias("reason"),
        lit(1).alias("notes"),
        col("received_at").alias("first_received"),
        col("received_at").alias("last_received"),
    )
    note_groups = parsed_notes.groupBy("clauses", "reason").agg(*_note_aggregates())
    return note_groups.withColumn(
        "wording", unhex(sha2(array_join("clauses", ","), 256))
    )


def _note_aggregates() -> list[Column]:
    return [
        F.sum("notes").alias("notes"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    ]


def _select_best_phrases(
    note_clauses: DataFrame, min_mentions: float, max_phrase_words: int
) -> DataFrame:
    """Return the `best` theme for each clause that has one, as a struct that sorts by score."""
    clauses = materialize(
        note_clauses.groupBy("clause", "reason").agg(F.sum("notes").alias("notes"))
    )
    phrases = clauses.withColumn(
        "phrase", explode(_extract_ngrams(col("clause"), max_phrase_words))
    )
    scored_phrases = _score_distinctive_phrases(
        phrases, _reason_distribution(clauses), min_mentions
    )
    best_phrases = materialize(
        phrases.join(scored_phrases, "phrase")
        .groupBy("clause")
        .agg(F.max(struct("score", "phrase", "mentions")).alias("best"))
    )
    # A phrase must rank first in most of its mentions, or it is just a fragment of other themes.
    win_counts = aggregate_by_key(
        best_phrases.join(clauses, "clause"), ["best"], F.sum("notes").alias("wins")
    )
    return best_phrases.join(
        win_counts.filter(col("wins") * 2 > col("best.mentions")), "best", "left_semi"
    )


def _reason_distribution(clauses: DataFrame) -> DataFrame:
    """Compute each stated reason's share of all labeled clause occurrences as `usual_share`."""
    labeled_clauses = require_not_null(clauses, ["reason"])
    reason_counts = aggregate_by_key(
        labeled_clauses, ["reason"], F.sum("notes").alias("notes")
    )
    prior = col("notes") / labeled_clauses.agg(F.sum("notes")).scalar()
    return reason_counts.select("reason", prior.alias("usual_share"))


def _score_distinctive_phrases(
    phrases: DataFrame, reason_priors: DataFrame, min_mentions: float
) -> DataFrame:
    """Return frequent, non-boilerplate phrases with their `mentions` and `score`."""
    by_reason = phrases.groupBy("phrase", "reason").agg(F.sum("notes").alias("notes"))
    count = when(col("reason").isNotNull(), col("notes"))
    labeled_total = F.sum(count)
    # The last term is the Miller-Madow correction for small-sample bias.
    entropy = (
        log(labeled_total)
        - (F.sum(count * log(count)) - (F.count(count) - 1) / 2) / labeled_total
    )
    cross_entropy = -F.sum(count * log("usual_share")) / labeled_total
    specificity = 1 - coalesce(try_divide(entropy, cross_entropy), lit(0))
    phrase_stats = aggregate_by_key(
        by_reason.join(reason_priors, "reason", "left"),
        ["phrase"],
        F.sum("notes").alias("mentions"),
        specificity.alias("specificity"),
    )
    distinctive_phrases = phrase_stats.filter(
        (col("mentions") >= min_mentions) & (col("specificity") >= _MIN_SPECIFICITY)
    )
    # Frequency times length is highest for the complete recurring phrase, since sub-phrases are
    # shorter and extensions are less frequent.
    word_coverage = col("mentions") * size(split("phrase", " "))
    return distinctive_phrases.withColumn(
        "score", round_total(word_coverage * col("specificity"))
    )


def _extract_ngrams(clause: Column, max_words: int) -> Column:
    """Return the distinct n-grams of up to `max_words` words in a clause."""
    ngrams = [
        regexp_extract_all(
            clause, lit(rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{extra_words}}}))")
        )
        for extra_words in range(max_words)
    ]
    return array_distinct(concat(*ngrams))
