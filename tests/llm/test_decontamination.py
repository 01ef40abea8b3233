import hashlib
import re
from collections import defaultdict

import pytest

from pagetrawl.llm import frames
from pagetrawl.llm.decontamination import find_contamination
from pagetrawl.llm.queries import benchmark_overlap
from pagetrawl.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    get_sample_dir,
    read_sample_rows,
)


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_overlap(docs, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in sorted({row for row in docs if row[0] is not None}):
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for n in ngram_lengths:
            for start in range(len(words) - n + 1):
                if ids := item_ids_by_ngram.get(words[start : start + n]):
                    matched_positions.update(range(start, start + n))
                    matched_ids.update(ids - {None})
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


def compute_actual_overlap(spark, docs, items, **kwargs):
    benchmark_df = create_local_table(spark, items, "item_id bigint, text string")
    result_df = find_contamination(documents(spark, docs), benchmark_df, **kwargs)
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_handles_edge_cases_and_varied_item_lengths(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    words = random_words(1, 40)
    items = [
        (1, " ".join(words)),
        (2, " ".join(words[5:15])),
        (3, "One!"),
        (4, "b, a"),
        (5, None),
    ]
    items += [(6, "..."), (None, "no id"), (3, "One!"), (7, "x " * 12), (8, "É")]
    texts = [
        " ".join(words[start : start + n]) for start in (0, 5, 29) for n in (9, 10, 11)
    ]
    texts += [
        "-".join(words).upper(),
        "x " * 50,
        "é",
        f"{random_text(2, 100_000)} {' '.join(words)}",
    ]
    docs = [
        *enumerate(EDGE_CASE_TEXTS + texts),
        (3, "one"),
        (None, "one"),
        (99, "with no id"),
    ]
    assert compute_actual_overlap(spark, docs, items) == list(
        compute_expected_overlap(docs, items)
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 1), (4, 4)])
def test_finds_all_shared_windows_with_many_ties(spark, window, gram):
    items = [(seed, random_text(seed, 14, vocabulary=2)) for seed in range(8)]
    docs = [(seed, random_text(seed, seed, vocabulary=2)) for seed in range(120)]
    expected = list(compute_expected_overlap(docs, items, window))
    assert (
        compute_actual_overlap(spark, docs, items, window=window, gram=gram) == expected
    )


def test_empty_tables(spark):
    assert compute_actual_overlap(spark, [], [(1, "some words")]) == []
    assert compute_actual_overlap(spark, [(1, "some words")], []) == [
        (1, 2, [], [], False)
    ]


def test_sample_overlap_matches_brute_force(spark):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    docs = read_sample_rows("documents", "doc_id", "text")
    items = read_sample_rows("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(matched_positions),
            len(ids),
            hash_ids(ids),
            bool(matched_positions),
        )
        for doc_id, n_words, matched_positions, ids, _ in compute_expected_overlap(
            docs, items
        )
    ]
    assert (
        sorted(map(tuple, benchmark_overlap(spark, get_sample_dir()).collect()))
        == expected
    )
    assert any(row[-1] for row in expected)
