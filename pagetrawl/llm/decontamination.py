"""Benchmark decontamination by winnowing, in built-in functions only.

A window of ``t`` words holds ``t - k + 1`` k-grams, and its fingerprint is their smallest hash
(Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal fingerprints, so no shared span of
``t`` words is missed, while neighbouring windows mostly share theirs and are looked up once. Each
fingerprint that meets the benchmark is extended to the windows that chose it, and these are
compared word for word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pagetrawl.functions.text import ascii_lower
from pagetrawl.llm.frames import (
    evaluate_once,
    broadcast_if_small,
    consecutive_elements,
    select_texts_with_id,
    null_to_empty,
    index_range,
    materialize_lookup_table,
    store,
)

WINDOW_WORDS = 10
NGRAM_WORDS = 5
# An item shorter than a window is found by its first words, so many at most.
PREFIX_WORDS = 3
# Digits, lower-case ASCII letters and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Per document: ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    ``hit_words`` are the sorted places of the words inside an occurrence of a benchmark window,
    and ``item_ids`` are the sorted items with such a window. An item shorter than a window is one
    window itself. Null and empty texts have no words, on either side. An item without an id hits
    words but is not listed. Repeated rows give one row, and documents without an id give none.
    """
    if not 1 <= gram <= window:
        raise ValueError("a k-gram needs at least one word and must fit into a window")
    windows, totals = store(
        _benchmark_windows(benchmark, window),
        lengths="collect_set(n_window)",
        n_bytes="sum(48 + octet_length(phrase))",
    )
    texts = select_texts_with_id(docs)
    lengths = {n if n == window else min(n, PREFIX_WORDS) for n in totals["lengths"]}
    grams = {n: gram if n == window else n for n in sorted(lengths)}
    looked_up, counts = store(
        _match_fingerprints(
            texts, _benchmark_fingerprints(windows, window, gram), grams
        ),
        n_seeds="count(first)",
    )
    seeds = (
        looked_up.filter("first IS NOT NULL")
        .groupBy("doc_id")
        .agg(collect_set(struct("n_window", "first", "end")).alias("seeds"))
    )
    seeded = texts.join(broadcast_if_small(seeds, 96 * counts["n_seeds"]), "doc_id")
    items = broadcast_if_small(windows, totals["n_bytes"])
    hits = (
        _expand_seeds(seeded)
        .join(items, ["n_window", "phrase"])
        .groupBy("doc_id")
        .agg(collect_set("span").alias("spans"), collect_set("item_id").alias("items"))
    )
    sizes = (
        looked_up.filter("first IS NULL").groupBy("doc_id").agg(F.max("end").alias("n"))
    )
    covered = flatten(
        transform("spans", lambda span: sequence(span["first"], span["last"]))
    )
    return sizes.join(hits, "doc_id", "left").select(
        "doc_id",
        col("n").cast("long").alias("n_words"),
        coalesce(sort_array(array_distinct(covered)), array()).alias("hit_words"),
        coalesce(sort_array("items"), array()).alias("item_ids"),
        col("spans").isNotNull().alias("contaminated"),
    )


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def _ngram_hashes(words: Column, gram: int) -> Column:
    starts = index_range(size(words) - gram + 1)
    return transform(
        starts, lambda at: xxhash64(*consecutive_elements(words, at, gram))
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct ``(item_id, n_window, phrase)`` of all items."""

    def windows(words: Column) -> Column:
        n_window = least(size(words), lit(window))
        return transform(
            index_range(size(words) - greatest(n_window, lit(1)) + 1),
            lambda at: struct(
                n_window.alias("n_window"),
                concat_ws(" ", *consecutive_elements(words, at, window)).alias(
                    "phrase"
                ),
            ),
        )

    return benchmark.select(
        "item_id", inline(evaluate_once(_extract_words(null_to_empty("text")), windows))
    ).distinct()


def _benchmark_fingerprints(windows: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint(words: Column) -> Column:
        smallest = array_min(_ngram_hashes(words, gram))
        opening = xxhash64(F.slice(words, 1, PREFIX_WORDS))
        return when(size(words) == window, smallest).otherwise(opening)

    known = evaluate_once(split("phrase", " "), fingerprint).alias("known")
    return materialize_lookup_table(windows.select(known, "n_window").distinct())


def _winnow(words: Column, window: int, gram: int) -> Column:
    """The runs of windows that share a fingerprint, by their starts from ``first`` to ``end``."""
    n_windows = size(words) - window + 1

    def minima(hashes: Column) -> Column:
        if gram == window:
            return hashes
        n_grams = window - gram + 1
        return transform(
            index_range(n_windows),
            lambda at: least(*consecutive_elements(hashes, at, n_grams)),
        )

    def runs(smallest: Column) -> Column:
        def is_new(at: Column) -> Column:
            return ~smallest[at].eqNullSafe(get(smallest, at - 1))

        def between(firsts: Column) -> Column:
            return transform(
                firsts,
                lambda at, i: _fingerprint_run(
                    smallest[at], at, nvl(get(firsts, i + 1), n_windows)
                ),
            )

        return evaluate_once(F.filter(index_range(n_windows), is_new), between)

    return evaluate_once(evaluate_once(_ngram_hashes(words, gram), minima), runs)


def _fingerprint_run(fingerprint: Column, first: Column, end: Column) -> Column:
    return struct(
        fingerprint.alias("fingerprint"), first.alias("first"), end.alias("end")
    )


def _match_fingerprints(
    texts: DataFrame, fingerprints: DataFrame, grams: dict[int, int]
) -> DataFrame:
    """The runs that meet the benchmark, and for each document one without a ``first``.

    The latter ends at the number of words, so that clean documents are split only once.
    """

    def runs(words: Column) -> Column:
        whole = _fingerprint_run(xxhash64("doc_id"), lit(None).cast("int"), size(words))
        return concat(
            array(whole), *(_winnow(words, *sizes) for sizes in grams.items())
        )

    return (
        texts.select("doc_id", inline(evaluate_once(_extract_words("text"), runs)))
        .join(fingerprints, col("fingerprint") == col("known"), "left")
        .filter("known IS NOT NULL OR first IS NULL")
        .select("doc_id", "n_window", "first", "end")
    )


def _expand_seeds(seeded: DataFrame) -> DataFrame:
    """The ``phrase`` and word ``span`` of every window in a document's seeds."""

    def window(words: Column, at: Column, n_window: Column) -> Column:
        span = struct(at.alias("first"), (at + n_window - 1).alias("last"))
        phrase = concat_ws(
            " ", transform(index_range(n_window), lambda i: get(words, at + i))
        )
        return struct(
            span.alias("span"), n_window.alias("n_window"), phrase.alias("phrase")
        )

    def windows(words: Column) -> Column:
        def of_seed(seed: Column) -> Column:
            starts = sequence(seed["first"], seed["end"] - 1)
            return transform(starts, lambda at: window(words, at, seed["n_window"]))

        return flatten(transform("seeds", of_seed))

    return seeded.select(
        "doc_id", inline(evaluate_once(_extract_words("text"), windows))
    )
