import random
import re
from collections import Counter

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tillroll.llm import queries
from tillroll.llm.quality_rules import Rule, assess_quality, filter_by_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD_TEXT = "\n".join(
    f"The {generate_text(i, 4)} of {generate_text(-i - 99, 4)}." for i in range(10)
)


def compute_expected_metrics(text):
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark, either_ansi_mode):
    rng = random.Random(0)
    fragments = [*"  \n\r\ta1é😀#|\x00\x01\xa0", "a ", "a "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, "a a a", "a a a a", generate_text(0, 60_000) * 2], start=100
        ),
    ]
    assessed_df = assess_quality(with_conflicting_columns(table(spark, rows)))
    expected = [
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(assessed_df.select(assessed_df.columns[:6]), expected)


def test_reports_each_violated_rule_by_name(spark):
    cases = {
        "too_short": " ".join(GOOD_TEXT.split()[:49]),
        "repeated_words": GOOD_TEXT.replace("\n", " ") * 2,
        "word_length": GOOD_TEXT.replace(".", "x" * 70),
        "symbols": GOOD_TEXT.replace(".", "##"),
        "few_letters": GOOD_TEXT + " " + " ".join(map(str, range(100, 150))),
        "few_stop_words": GOOD_TEXT.replace(" ", "q "),
        "repeated_lines": GOOD_TEXT.replace("\n", "\nmenu\nhome\n"),
        "bullet_lines": "- " + GOOD_TEXT.replace("\n", "\n- "),
        "ellipsis_lines": GOOD_TEXT.replace(".", "..."),
    }
    texts = [
        *cases.values(),
        GOOD_TEXT,
        " ".join(GOOD_TEXT.split()[:50]),
        GOOD_TEXT.replace(".", "#"),
    ]
    assessed_df = assess_quality(table(spark, list(enumerate(texts))))
    expected = [*(([name], False) for name in cases), *[([], True)] * 3]
    assert_same_rows(assessed_df.select("broken_rules", "kept"), expected)


def test_custom_rules_filter_rows_and_preserve_columns(spark):
    rules = [Rule("one_word", "n_words", at_least=1, at_most=1)]
    filtered_df = filter_by_rules(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), rules
    )
    assert_same_rows(
        filtered_df,
        [(4, "one", *CONFLICTING_COLUMNS), (None, "one", *CONFLICTING_COLUMNS)],
    )


def test_plan_has_no_shuffles_or_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        assess_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (
        not re.search("Exchange|Python|Generate", plan)
        and plan.count("sort_array") == 1
    )


def test_query_on_sample_data_matches_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_rows(sample_dir):
        metrics = compute_expected_metrics(text)
        assert results_by_id[doc_id][1:7] == (
            *metrics,
            metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0],
        )
    labels = read_stored_rows(sample_dir, "labels", ("doc_id", "quality"))
    is_correct = [
        results_by_id[doc_id].kept == quality
        for doc_id, quality in labels
        if not results_by_id[doc_id].base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
