import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagetrawl.llm.queries import balanced_shards
from pagetrawl.llm.sharding import (
    SlotStats,
    SlotMap,
    initial_slot_map,
    compute_slot_stats,
    read_shards,
    rebalance,
    reshard,
    shard_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_sample_dir,
    read_sample_rows,
)


def compute_load_imbalance(slot_map, slot_stats):
    shard_bytes = [0] * slot_map.n_shards
    for shard, stats in zip(slot_map.shard_of, slot_stats):
        shard_bytes[shard] += stats.n_bytes
    return max(shard_bytes) - min(shard_bytes)


def group_by_shard(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row.shard].append(row[column])
    return groups


def has_contiguous_positions(groups):
    return all(
        sorted(positions) == list(range(len(positions)))
        for positions in groups.values()
    )


@given(st.lists(st.integers(0, 50), min_size=1), st.integers(1, 6), st.integers(1, 6))
def test_shard_imbalance_is_bounded_by_largest_slot(
    sizes, n_shards_before, n_shards_after
):
    slot_stats = [SlotStats(1, size) for size in sizes]
    initial_map = initial_slot_map(slot_stats, n_shards_before)
    rebalanced_map = rebalance(initial_map, slot_stats[::-1], n_shards_after)
    assert (initial_map.version, rebalanced_map.version) == (1, 2)
    assert max(
        compute_load_imbalance(initial_map, slot_stats),
        compute_load_imbalance(rebalanced_map, slot_stats[::-1]),
    ) <= max(sizes)


def test_adding_shard_moves_near_minimum_number_of_slots():
    rng = random.Random(1)
    slot_stats = [SlotStats(1, rng.randrange(500, 1500)) for _ in range(4096)]
    initial_map = initial_slot_map(slot_stats, 16)
    n_moved = sum(
        a != b
        for a, b in zip(
            initial_map.shard_of, rebalance(initial_map, slot_stats, 17).shard_of
        )
    )
    assert n_moved <= 1.1 * 4096 / 17
    assert rebalance(initial_map, slot_stats, 16).shard_of == initial_map.shard_of


def test_preserves_edge_case_rows_and_versions_slot_maps(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 300_000]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows + [(100 + n, "a copy") for n in range(200)])
    shard_documents(docs_df, str(tmp_path), 3)
    initial_map = SlotMap.load(spark, f"{tmp_path}/slot_map")
    sharded_rows = shard_documents(
        docs_df, str(tmp_path), 4, previous=initial_map
    ).collect()
    assert sort_rows(row.record for row in sharded_rows) == sort_rows(docs_df.collect())
    assert has_contiguous_positions(group_by_shard(sharded_rows, "position"))

    latest_map = SlotMap.load(spark, f"{tmp_path}/slot_map")
    assert (latest_map.version, latest_map.n_shards) == (2, 4)
    assert all(
        latest_map.shard_of[row.virtual_slot] == row.shard for row in sharded_rows
    )
    assert SlotMap.load(spark, f"{tmp_path}/slot_map", 1) == initial_map
    with pytest.raises(FileExistsError):
        initial_map.save(spark, f"{tmp_path}/slot_map")


def test_reshard_copies_only_reassigned_slots(spark, tmp_path):
    docs_df = documents(spark, [(n, "x" * (n % 50)) for n in range(1000)])
    initial_rows = shard_documents(docs_df, str(tmp_path), 4, n_slots=128).collect()
    scaled_up_rows = reshard(spark, str(tmp_path), 5).collect()
    (copied_dir,) = tmp_path.glob("shards-2-*")
    assert 150 <= pq.read_table(copied_dir).num_rows <= 250

    scaled_down_rows = reshard(spark, str(tmp_path), 3).collect()
    for sharded_rows, n_shards in ((scaled_up_rows, 5), (scaled_down_rows, 3)):
        assert sorted(row.record for row in sharded_rows) == sorted(
            row.record for row in initial_rows
        )
        positions = group_by_shard(sharded_rows, "position")
        assert sorted(positions) == list(range(n_shards)) and has_contiguous_positions(
            positions
        )
    assert sorted(read_shards(spark, str(tmp_path), 1).collect()) == sorted(
        initial_rows
    )


def test_retry_succeeds_after_interrupted_slot_map_write(spark, tmp_path, monkeypatch):
    def interrupt_save(*_):
        (tmp_path / "slot_map" / "version=1" / "_temporary").mkdir(parents=True)
        raise InterruptedError

    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SlotMap, "save", interrupt_save)
        shard_documents(docs_df, str(tmp_path), 2, n_slots=16)
    assert shard_documents(docs_df, str(tmp_path), 2, n_slots=16).count() == len(
        EDGE_CASE_TEXTS
    )


def test_null_ids_do_not_cause_slot_skew(spark):
    slot_stats = compute_slot_stats(
        documents(spark, [(None, str(n)) for n in range(400)]), 16
    )
    assert max(stats.n_rows for stats in slot_stats) < 50


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert shard_documents(documents(spark, []), str(tmp_path), 4).count() == 0
    assert reshard(spark, str(tmp_path), 2).count() == 0


def test_sample_shards_are_balanced(spark):
    actual = balanced_shards(spark, get_sample_dir()).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert has_contiguous_positions(group_by_shard(actual, "slot"))
    shard_sizes = [sum(sizes) for sizes in group_by_shard(actual, "size").values()]
    assert len(shard_sizes) == 16 and max(shard_sizes) <= 1.01 * min(shard_sizes)
