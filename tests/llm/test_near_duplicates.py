import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pagetrawl.llm import frames, near_duplicates
from pagetrawl.llm.components import connected_components
from pagetrawl.llm.hyperminhash import (
    LshBanding,
    estimate_jaccard,
    compute_registers,
    shingle_sets,
)
from pagetrawl.llm.near_duplicates import near_duplicate_classes
from pagetrawl.llm.queries import near_duplicate_groups
from pagetrawl.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    get_sample_dir,
    read_sample_rows,
)


def compute_expected_classes(rows, shingle_size, threshold_pct):
    """Compute the expected near-duplicate classes using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    shingles.pop(None, None)
    labels = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        is_candidate = left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        )
        overlap = (
            len(left & right)
            if is_candidate and labels[left_id] != labels[right_id]
            else -1
        )
        if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    return [
        (key, len(shingles[key]), labels[key], labels[key] == key) for key in doc_ids
    ]


def edited(words, seed, n_edits):
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"e{seed}" if i in edit_positions else word for i, word in enumerate(words)
    )


def compute_actual_classes(spark, rows, *settings):
    return sorted(
        map(tuple, near_duplicate_classes(documents(spark, rows), *settings).collect())
    )


def random_hash_sets(sizes):
    rng = np.random.default_rng(1)
    return [rng.integers(2**64, size=size, dtype=np.uint64) for size in sizes]


@pytest.mark.parametrize("size", [20, 400, 20_000])
def test_pairs_at_threshold_have_accurate_estimates_and_share_lsh_band(size):
    banding = LshBanding(0.85, near_duplicates.MISS_RATE)
    estimates = []
    for hashes in random_hash_sets([size] * 200):
        pair = [np.sort(hashes), np.sort(hashes[: size * 85 // 100])]
        registers = compute_registers(pair)
        estimate, _ = estimate_jaccard(
            registers[0], size, registers[1:], np.array([len(pair[1])])
        )
        estimates.append(estimate)
        assert np.equal(*banding.keys(registers)).any()
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.01)


def test_jaccard_estimate_corrects_for_random_collisions():
    registers = compute_registers(
        [np.sort(hashes) for hashes in random_hash_sets([3000] * 2001)]
    )
    collision_rate = (registers[1:] == registers[0]).mean()
    self_similarity, _ = estimate_jaccard(
        registers[0], 3000, registers[:1], np.array([3000])
    )
    assert 1 - self_similarity[0] == pytest.approx(collision_rate, rel=0.35)


def test_short_unrelated_texts_share_no_lsh_band():
    texts = pa.array([random_text(seed, 4) for seed in range(500)])
    keys = LshBanding(0.85, near_duplicates.MISS_RATE).keys(
        compute_registers(shingle_sets(texts, 3))
    )
    assert len(np.unique(keys)) == keys.size


def test_connected_components_handles_chain_clique_and_self_loop(spark):
    chain = random.Random(1).sample(range(120), 120)
    edges = [*zip(chain, chain[1:]), *combinations(range(200, 206), 2), (300, 300)]
    actual = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint")
    ).collect()
    assert dict(actual) == dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        range(201, 206), 200
    )


def test_handles_edge_cases_ties_and_chains(spark):
    words = [f"u{n}" for n in range(400)]
    long_doc_words = random_words(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "b a",
        "x y z " * 9,
        "x y z x y",
    ]
    texts += [" ".join(words[:n]) for n in (22, 19)] + [
        " ".join(words[30:n]) for n in (51, 48)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(100, 300, 7)]
    texts += [
        edited(long_doc_words, 1, 50),
        edited(long_doc_words, 2, 50),
        " ".join(long_doc_words[:30_000]),
    ]
    rows = [(n * 37 % 101 - 3, text) for n, text in enumerate(texts)]
    rows += [rows[3], rows[30], (None, "one")]
    assert compute_actual_classes(spark, rows, 3, 85) == compute_expected_classes(
        rows, 3, 85
    )
    assert compute_actual_classes(spark, [], 3, 85) == []


@pytest.mark.parametrize(("n_words", "percent"), [(3, 85), (5, 80)])
def test_finds_all_matches_in_multi_block_group(spark, monkeypatch, n_words, percent):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    words = random_words(2, 120)
    texts = [edited(words, seed, 1 + seed % 5) for seed in range(4, 160)]
    texts += [f"{text} more" for text in texts[::5]]
    rows = list(enumerate(texts))
    expected = compute_expected_classes(rows, n_words, percent)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert compute_actual_classes(spark, rows, n_words, percent, 4000) == expected


def test_templated_pages_skip_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_outsider_tiles")
    rows = [
        (seed, f"{random_text(0, 100)} {random_text(seed, 12, 10**9)}")
        for seed in range(1, 200)
    ]
    assert compute_actual_classes(spark, rows, 3, 85, 4000) == compute_expected_classes(
        rows, 3, 85
    )


def test_sample_groups_match_brute_force(spark):
    expected = compute_expected_classes(
        read_sample_rows("documents", "doc_id", "text"), 3, 85
    )
    assert (
        sorted(map(tuple, near_duplicate_groups(spark, get_sample_dir()).collect()))
        == expected
    )
