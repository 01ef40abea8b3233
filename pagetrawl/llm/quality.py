"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

Words are runs of anything but ASCII white space, and lines end at line feeds. Nothing is
shuffled, and a text of ``n`` words takes time in proportion to ``n log n``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    char_length,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from pagetrawl.llm.frames import (
    evaluate_once,
    consecutive_elements,
    index_range,
    select_texts,
)

WORD = r"[^\x20\x09-\x0D]+"
# The commonest function words of each language.
STOP_WORDS = {
    "en": "the of and to in a is that it for was on as with be by this are at from have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur",
    "es": "de la que el en y a los del se las por un para con no una su al",
}

# What a rule can test, as SQL over the counts of a text. A ratio to nothing is null.
SIGNALS = {
    "n_words": "n_words",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbol_ratio": "try_divide(n_symbols, n_words)",
    "stop_word_ratio": "try_divide(n_stop_words, n_words)",
    "repeat_word_ratio": "try_divide(n_repeat_words, n_words)",
    "duplicate_line_ratio": "try_divide(n_dup_lines, n_lines)",
    "bullet_line_ratio": "try_divide(n_bullet_lines, n_lines)",
    "ellipsis_line_ratio": "try_divide(n_ellipsis_lines, n_lines)",
}


class QualityRule(NamedTuple):
    """A signal must lie between two inclusive bounds, of which either may be absent."""

    signal: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("stop_word_ratio", least=0.05),
    QualityRule("repeat_word_ratio", most=0.5),
    QualityRule("duplicate_line_ratio", most=0.3),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = tuple(" ".join(STOP_WORDS.values()).split()),
) -> DataFrame:
    """Per input row: ``doc_id``, the counts of its text, ``failed_rules`` and ``kept``.

    A value on a bound passes. A null or empty text has all counts 0 and no ratios, so only rules
    on ``n_words`` can reject it. Repeated rows and rows without an id are judged like any other.
    """
    if unknown := {rule.signal for rule in rules} - SIGNALS.keys():
        raise ValueError(
            f"unknown signals {sorted(unknown)}; choose from {sorted(SIGNALS)}"
        )
    text = col("text")
    counts = evaluate_once(
        regexp_extract_all(text, lit(WORD), 0),
        lambda words: evaluate_once(
            _non_blank_lines(text),
            lambda lines: _text_counts(text, words, lines, stop_words),
        ),
    )
    failures = [when(_violates_rule(rule), rule.signal) for rule in rules]
    failed = array_compact(array(*failures).cast("array<string>"))
    # Unpacking by a generator keeps Catalyst from copying the counting into each later use.
    counted = select_texts(docs).select("doc_id", inline(array(counts)))
    return counted.withColumns({"failed_rules": failed, "kept": size(failed) == 0})


def _violates_rule(rule: QualityRule) -> Column:
    value = expr(SIGNALS[rule.signal])
    return (value < lit(rule.least)) | (value > lit(rule.most))


def _non_blank_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(split(text, "\n"), lambda line: ltrim(line, lit(" \t\v\f\r")) != "")


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    spellings = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": char_length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, _is_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _is_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line)
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_trigram_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text holds more than once.

    Windows are first sorted as longs, a 32-bit hash above the place. Only the few that share
    their hash are then spelled out and compared, so the count is exact.
    """

    def packed(at: Column) -> Column:
        code = F.hash(*consecutive_elements(words, at, 3))
        return shiftleft(code.cast("long"), 32) + at

    def spelled(window: Column) -> Column:
        at = window.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *consecutive_elements(words, at, 3)).alias("text"),
            at.alias("at"),
        )

    windows = transform(index_range(size(words) - 2), packed)
    suspects = _items_with_duplicate_keys(
        windows, lambda window: shiftright(window, 32)
    )
    repeated = _items_with_duplicate_keys(
        transform(suspects, spelled), lambda window: window["text"]
    )
    covered = transform(
        repeated, lambda window: sequence(window["at"], window["at"] + 2)
    )
    return size(array_distinct(flatten(covered)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose key another item has too; items must sort by their key first."""

    def in_runs(ordered: Column) -> Column:
        def same(at: Column, step: int) -> Column:
            return key(ordered[at]).eqNullSafe(key(get(ordered, at + step)))

        def members(at: Column) -> Column:
            last_pair = array(ordered[at], ordered[at + 1])
            return when(same(at, 2), array(ordered[at])).otherwise(last_pair)

        followed = F.filter(index_range(size(ordered) - 1), lambda at: same(at, 1))
        return flatten(transform(followed, members))

    return evaluate_once(sort_array(items), in_runs)
