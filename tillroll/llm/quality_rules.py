"""Heuristic quality rules: a table of thresholds, compiled into one Spark projection.

No Python runs on the executors and no shuffle is required. The metrics follow Rae et al., "Scaling
Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillroll.llm.documents import WORD, evaluate_once, sanitize_text

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on as was are by this from "
    "der die das und ist von mit den zu ein eine nicht sich auf für als "
    "le la les de des du et un une est que qui dans pour pas sur par en "
    "el los las y del por con para se su no una"
).split()


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the metric `measure`, or on its ratio to the metric `per`."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Return whether the `metrics` struct violates this rule. A 0/0 ratio always passes."""
        numerator = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)

        def compare_to(bound: float) -> Column:
            fraction = Fraction(bound).limit_denominator()
            return numerator * fraction.denominator - denominator * fraction.numerator

        too_low = lit(False) if self.at_least is None else compare_to(self.at_least) < 0
        too_high = lit(False) if self.at_most is None else compare_to(self.at_most) > 0
        return too_low | too_high


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_letters", "n_letter_words", per="n_words", at_least=0.7),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, metrics, violated rule names (`broken_rules`) and `kept` flag.

    All metrics are 0 for a null or empty text. Words are split on ASCII whitespace and lines on
    line feeds, ignoring blank lines. The metrics are:

    - `n_words`, and `word_chars`, their total length in code points;
    - `n_symbols`, the number of characters matching `#*$%&|<>`;
    - `n_dup_lines`, the lines that duplicate an earlier line;
    - `n_repeat_words`, the words covered by a trigram that occurs more than once in the text;
    - `n_letter_words`, the words containing a letter, and `n_stop_words` (case-insensitive);
    - `n_lines`, `n_bullet_lines` (leading bullet) and `n_ellipsis_lines` (trailing ellipsis).
    """
    assessed = docs.select(
        "doc_id", _evaluate_rules(rules, stop_words).alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*")


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of `docs` that pass every rule, preserving all columns."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    def apply_rules(metrics: Column) -> Column:
        rule_names = (when(rule.is_broken(metrics), rule.name) for rule in rules)
        violations = array_compact(array(*rule_names).cast("array<string>"))
        return metrics.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    text = sanitize_text()
    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = struct(words.alias("words"), lines.alias("lines"))
    return evaluate_once(
        evaluate_once(
            tokenized,
            lambda doc: _compute_metrics(doc["words"], doc["lines"], stop_words),
        ),
        apply_rules,
    )


def _compute_metrics(words: Column, lines: Column, stop_words: Sequence[str]) -> Column:
    def count_matching(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(sanitize_text(), lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_trigrams(words),
        "n_letter_words": count_matching(words, r"\p{L}"),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching(lines, r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching(lines, r"(\.\.\.|…)\s*+$"),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting `word word word position` strings makes duplicate trigrams adjacent. The entries for the
    last two positions have fewer words, so they never match another entry.
    """
    entries = transform(
        words,
        lambda word, i: concat_ws(
            "\t", concat_ws(" ", word, get(words, i + 1), get(words, i + 2)), i
        ),
    )

    def count_covered_positions(sorted_entries: Column, trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_entries,
            lambda _, i: (trigrams[i] == get(trigrams, i - 1))
            | (trigrams[i] == get(trigrams, i + 1)),
        )
        starts = transform(
            repeated, lambda entry: substring_index(entry, "\t", -1).cast("int")
        )
        positions = flatten(transform(starts, lambda start: sequence(start, start + 2)))
        return size(array_distinct(positions))

    def count_repeated_words(sorted_entries: Column) -> Column:
        trigrams = transform(
            sorted_entries, lambda entry: substring_index(entry, "\t", 1)
        )
        return evaluate_once(
            trigrams,
            lambda evaluated: count_covered_positions(sorted_entries, evaluated),
        )

    return evaluate_once(sort_array(entries), count_repeated_words)
