import re
from collections import Counter

import pytest

from pagetrawl.llm.quality import QualityRule, evaluate_quality
from pagetrawl.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    get_sample_dir,
    read_sample_rows,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_for_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\r\nx\n \n \nx\r",
        "#<>|",
        random_text(1, 200_000, 90),
    ]
    texts += [random_text(seed, seed, 3) for seed in range(30)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    actual = evaluate_quality(documents(spark, rows)).select(*COUNT_COLUMNS).collect()
    assert sort_rows(actual) == sort_rows(compute_expected_counts(*row) for row in rows)


def test_each_default_rule_rejects_violating_text(spark):
    def make_sentences(template, n=20):
        return "".join(
            template.format(*random_text(seed, 3).split()) for seed in range(n)
        )

    cases = {
        "": make_sentences("{} the {} with {}.\n"),
        "n_words": make_sentences("{} the {} with {}.\n", 9),
        "mean_word_length": make_sentences("{0}{1}{2}{0}{1}{2} the ", 30),
        "symbol_ratio": make_sentences("{} the {}### with {}.\n"),
        "stop_word_ratio": make_sentences("{} {} {}.\n"),
        "repeat_word_ratio": make_sentences("{} the {} with {}. ", 10) * 2,
        "duplicate_line_ratio": make_sentences("{} the {} with {}.\nHome\n"),
        "bullet_line_ratio": make_sentences("- {} the {} with {}.\n"),
        "ellipsis_line_ratio": make_sentences("{} the {} with {}...\n"),
    }
    verdicts = (
        evaluate_quality(documents(spark, enumerate(cases.values())))
        .sort("doc_id")
        .collect()
    )
    assert [",".join(row.failed_rules) for row in verdicts] == list(cases)
    assert [row.kept for row in verdicts] == [not rule for rule in cases]


def test_rule_bounds_are_inclusive(spark):
    docs_df = documents(spark, [(n, random_text(n, n)) for n in range(5)])
    passed_df = evaluate_quality(
        docs_df, [QualityRule("n_words", least=2, most=3)]
    ).filter("kept")
    assert {row.doc_id for row in passed_df.collect()} == {2, 3}
    assert evaluate_quality(docs_df, []).filter("kept").count() == 5


def test_accepts_empty_input_and_rejects_unknown_signals(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="beauty"):
        evaluate_quality(documents(spark, []), [QualityRule("beauty", least=1)])


def test_plan_splits_text_once_without_python_udf_or_shuffle(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = (
        evaluate_quality(docs_df)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("regexp_extract_all(text") == 2
    assert not re.search("Python|Arrow|Exchange", plan)


def test_sample_counts_are_exact_and_verdicts_match_labels(spark):
    actual = quality_verdicts(spark, get_sample_dir()).collect()
    expected = [
        compute_expected_counts(*row)
        for row in read_sample_rows("documents", "doc_id", "text")
    ]
    assert sorted(row[: len(COUNT_COLUMNS)] for row in actual) == sorted(expected)
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )
