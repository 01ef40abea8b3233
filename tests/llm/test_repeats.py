import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetrawl.llm.queries import repeated_passages
from pagetrawl.llm.repeats import remove_repeats
from pagetrawl.llm.suffix_arrays import (
    SortedWindows,
    common_prefix_lengths,
    suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    get_sample_dir,
    read_sample_rows,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 0, 0, 97, 255]), max_size=200).map(
    bytes
)


def removed(rows, width=100):
    """Compute each document's duplicate spans and remaining bytes using a set of all windows."""
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 4), st.integers(1, 40))
def test_suffix_array_and_lcp_match_brute_force(text, n_repeats, max_length):
    text *= n_repeats
    data = np.frombuffer(text, np.uint8)
    order, candidate_ranks = suffix_array(data, max_length)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)[:max_length])
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        common_prefix_lengths(data, order, np.arange(len(text)), max_length).tolist()
        == expected_lcp
    )
    assert common_prefix_lengths(data, order, candidate_ranks, max_length).tolist() == [
        expected_lcp[rank] for rank in candidate_ranks
    ]
    assert {
        rank - i
        for rank, n in enumerate(expected_lcp)
        if n == max_length
        for i in (0, 1)
    } <= set(candidate_ranks)


@settings(deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4), st.integers(1, 14))
def test_merge_detects_duplicate_windows_across_shards(texts, width):
    merged, seen = None, set()
    for shard_no, text in enumerate(texts):
        offsets = np.arange(len(text))
        is_start = offsets <= len(text) - width
        data = np.frombuffer(text, np.uint8)
        windows, repeats = SortedWindows.of_shard(
            data, 1000 * shard_no + offsets, is_start, width
        )
        actual = [*repeats, *(merged.merge(windows) if merged else [])]
        merged, expected = merged or windows, []
        for start in offsets[is_start]:
            expected += [start] * (text[start : start + width] in seen)
            seen.add(text[start : start + width])
        assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(100, 2**18), (100, 1000), (13, 300)]
)
def test_handles_edge_cases_frequent_passages_and_long_texts(spark, width, shard_bytes):
    passage = random_text(1, 40)
    line = random_text(2, 13)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 3000,
        "ab" * 70,
        passage[:99],
        passage[:100],
        passage[50:150],
    ]
    texts += [
        f"{random_text(n, 12)} {(passage, line)[n % 2]} {random_text(500 + n, 9)}"
        for n in range(240)
    ]
    texts += [
        f"ä{'日' * 40}é",
        f"Ĥ{'日' * 40}è",
        f"{random_text(7, 4000)} {random_text(7, 300)}",
    ]
    rows = [(n * 7919 % 1009 - 9, text) for n, text in enumerate(texts)]
    rows += [rows[-1], rows[20], (None, passage)]

    expected = removed(rows, width) | {None: ([], passage.encode())}
    actual = remove_repeats(documents(spark, rows), width, shard_bytes).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.spans)), row.kept_bytes) == expected[
            row.record.doc_id
        ]
        boundaries = [0, *(offset for span in row.spans for offset in span), None]
        data = (row.record.text or "").encode()
        parts = [
            data[start:end].decode(errors="ignore")
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        assert row.kept_text == (row.record.text and "".join(parts))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_sample_repeats_match_reference(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in removed(rows).items()
    ]
    assert (
        sorted(map(tuple, repeated_passages(spark, get_sample_dir()).collect()))
        == expected
    )
