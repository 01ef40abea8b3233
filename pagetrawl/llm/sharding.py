"""Sharding with a fixed number of virtual slots.

A document's id permanently determines its virtual slot. A small, versioned map assigns slots to
shards, so rebalancing updates that map and moves whole slots. Hashing ids rather than texts or
sources prevents duplicate content from skewing a slot. The driver collects only one row per slot.

A sharded folder contains slot maps and data tables, all immutable. Each map records which table
stores each slot, so a new version copies only the slots that move, and older versions remain
readable. A map is written after its data, so an interrupted run can simply be retried.
"""

import heapq
import uuid
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from pagetrawl.llm.frames import null_to_empty
from pagetrawl.sources.files import resolve_path
from pagetrawl.sources.tables import create_local_table

N_VIRTUAL_SLOTS = 8192
MAX_FILE_BYTES = 256 * 2**20
MAP_FOLDER = "slot_map"
_SLOT_SCHEMA = (
    "virtual_slot int, shard int, table string, n_rows bigint, n_bytes bigint"
)


class SlotStats(NamedTuple):
    """Row and byte counts for one virtual slot."""

    n_rows: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot assignment: ``shard_of[v]`` is the shard of virtual slot ``v``.

    Once the data is written, ``table_of[v]`` names the table that stores the slot's rows and
    ``record_columns`` is the record schema as a DDL string.
    """

    version: int
    n_shards: int
    shard_of: tuple[int, ...]
    loads: tuple[SlotStats, ...] = ()
    table_of: tuple[str, ...] = ()
    record_columns: str = ""

    def first_positions(self) -> list[int]:
        """Return each slot's starting row offset within its shard."""
        n_rows, offsets = [0] * self.n_shards, []
        for shard, stats in zip(self.shard_of, self.loads):
            offsets.append(n_rows[shard])
            n_rows[shard] += stats.n_rows
        return offsets

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to the slot map folder; a committed version is never overwritten."""
        path = f"{folder}/version={self.version}"
        file_system, part_glob = resolve_path(spark, f"{path}/part-*")
        if file_system.globStatus(part_glob):
            raise FileExistsError(path)
        slots = enumerate(zip(self.shard_of, self.table_of, self.loads, strict=True))
        rows = [(slot, shard, table, *stats) for slot, (shard, table, stats) in slots]
        metadata = {
            "n_shards": lit(self.n_shards),
            "record_columns": lit(self.record_columns),
        }
        # A single file makes the commit atomic, even if a failed attempt left files behind.
        map_df = (
            create_local_table(spark, rows, _SLOT_SCHEMA)
            .coalesce(1)
            .withColumns(metadata)
        )
        map_df.write.parquet(path, mode="append")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest."""
        schema = f"{_SLOT_SCHEMA}, n_shards int, record_columns string, version int"
        maps = spark.read.schema(schema).parquet(folder)
        if version is None:
            version = maps.agg(F.max("version")).first()[0]
        rows = sorted(maps.filter(col("version") == version).collect())
        if not rows or rows[-1].virtual_slot != len(rows) - 1:
            raise ValueError(
                f"{folder} does not hold exactly one slot map of version {version}"
            )
        _, shard_of, table_of, n_rows, n_bytes, *_ = zip(*rows)
        slot_stats = tuple(map(SlotStats, n_rows, n_bytes))
        return cls(
            version,
            rows[0].n_shards,
            shard_of,
            slot_stats,
            table_of,
            rows[0].record_columns,
        )


def record_size(text: Column | str) -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the record terminator."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def _virtual_slot(n_slots: int) -> Column:
    doc_id = col("doc_id").cast("long")
    slot = pmod(xxhash64(doc_id, when(doc_id.isNull(), col("text"))), lit(n_slots))
    return slot.cast("int").alias("virtual_slot")


def compute_slot_stats(
    docs: DataFrame, n_slots: int = N_VIRTUAL_SLOTS
) -> list[SlotStats]:
    """Count the rows and bytes in each virtual slot."""
    totals = docs.groupBy(_virtual_slot(n_slots)).agg(
        F.count("*"), F.sum(record_size("text"))
    )
    stats_by_slot = {
        slot: SlotStats(n_rows, n_bytes) for slot, n_rows, n_bytes in totals.collect()
    }
    return [stats_by_slot.get(slot, SlotStats()) for slot in range(n_slots)]


def initial_slot_map(slot_stats: Sequence[SlotStats], n_shards: int) -> SlotMap:
    """Build version 1 by greedily assigning slots, largest first, to the least loaded shard."""
    return rebalance(SlotMap(0, 0, (-1,) * len(slot_stats)), slot_stats, n_shards)


def rebalance(
    current: SlotMap, slot_stats: Sequence[SlotStats], n_shards: int
) -> SlotMap:
    """Return the next version of a slot map for updated slot stats or a new shard count.

    Slots from removed shards are reassigned. Slots then move from the largest shard to the
    smallest as long as that reduces their size difference; all other slots keep their shard. Ties
    go to the lowest index. Afterwards, no two shards differ by more than one slot's bytes.
    """
    if n_shards < 1 or len(slot_stats) != len(current.shard_of):
        raise ValueError(
            "a map needs at least one shard and a load for each of its slots"
        )
    shard_of = list(current.shard_of)
    unassigned = [
        slot for slot, shard in enumerate(shard_of) if not 0 <= shard < n_shards
    ]
    shard_sizes = [0] * n_shards
    for shard, stats in zip(shard_of, slot_stats):
        if 0 <= shard < n_shards:
            shard_sizes[shard] += stats.n_bytes

    shard_heap = sorted(zip(shard_sizes, range(n_shards)))
    for slot in sorted(unassigned, key=lambda slot: -slot_stats[slot].n_bytes):
        # Assign empty slots round-robin so that future documents are distributed evenly.
        shard = shard_of[slot] = (
            shard_heap[0][1] if slot_stats[slot].n_bytes else slot % n_shards
        )
        if slot_stats[slot].n_bytes:
            shard_sizes[shard] += slot_stats[slot].n_bytes
            heapq.heapreplace(shard_heap, (shard_sizes[shard], shard))

    _rebalance_slots(shard_of, shard_sizes, slot_stats)
    return SlotMap(current.version + 1, n_shards, tuple(shard_of), tuple(slot_stats))


def _rebalance_slots(
    shard_of: list[int], shard_sizes: list[int], slot_stats: Sequence[SlotStats]
) -> None:
    """Reassign slots in place until no move narrows the largest-to-smallest shard gap."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in shard_sizes]
    for n_bytes, slot in sorted(
        (stats.n_bytes, slot) for slot, stats in enumerate(slot_stats)
    ):
        if n_bytes:
            slots_by_shard[shard_of[slot]].append((n_bytes, slot))
    while True:
        largest = shard_sizes.index(max(shard_sizes))
        smallest = shard_sizes.index(min(shard_sizes))
        gap = shard_sizes[largest] - shard_sizes[smallest]
        if not slots_by_shard[largest] or slots_by_shard[largest][0][0] >= gap:
            return
        half_gap_idx = bisect_left(slots_by_shard[largest], (gap // 2 + 1,))
        n_bytes, slot = slots_by_shard[largest].pop(max(half_gap_idx - 1, 0))
        insort(slots_by_shard[smallest], (n_bytes, slot))
        shard_of[slot] = smallest
        shard_sizes[largest] -= n_bytes
        shard_sizes[smallest] += n_bytes


def shard_documents(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    previous: SlotMap | None = None,
    n_slots: int = N_VIRTUAL_SLOTS,
) -> DataFrame:
    """Write all documents to shards balanced by bytes, and return rows as in :func:`read_shards`.

    If ``previous`` is given, the new map is rebalanced from it. The first map fixes ``n_slots``,
    which also caps write parallelism. A null text has size 1. Duplicate rows are colocated and
    each gets its own position. Rows with a null id are hashed by their text.
    """
    n_slots = len(previous.shard_of) if previous else n_slots
    slot_stats = compute_slot_stats(docs, n_slots)
    slot_map = (
        rebalance(previous, slot_stats, n_shards)
        if previous
        else initial_slot_map(slot_stats, n_shards)
    )
    records = docs.select(_virtual_slot(n_slots), struct("*").alias("record"))
    table = _write_table(records, slot_map, folder)
    slot_map = replace(
        slot_map, table_of=(table,) * n_slots, record_columns=docs.schema.toDDL()
    )
    slot_map.save(docs.sparkSession, f"{folder}/{MAP_FOLDER}")
    return _read_live_rows(docs.sparkSession, folder, slot_map)


def reshard(spark: SparkSession, folder: str, n_shards: int) -> DataFrame:
    """Rebalance a sharded folder to a new shard count, copying only the slots that move."""
    current = SlotMap.load(spark, f"{folder}/{MAP_FOLDER}")
    updated = rebalance(current, current.loads, n_shards)
    moved = [
        slot
        for slot, shard in enumerate(updated.shard_of)
        if shard != current.shard_of[slot]
    ]
    table_of = list(current.table_of)
    if moved:
        is_moved = f"virtual_slot IN ({', '.join(map(str, moved))})"
        moved_rows = (
            _read_live_rows(spark, folder, current)
            .filter(is_moved)
            .select("virtual_slot", "record")
        )
        table = _write_table(moved_rows, updated, folder)
        for slot in moved:
            table_of[slot] = table
    updated = replace(
        updated, table_of=tuple(table_of), record_columns=current.record_columns
    )
    updated.save(spark, f"{folder}/{MAP_FOLDER}")
    return _read_live_rows(spark, folder, updated)


def read_shards(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Read one version, defaulting to the latest. Filtering on ``shard`` prunes partitions.

    Each row has ``virtual_slot``, its ``position`` in the shard (contiguous from 0, ordered by
    virtual slot and id) and the input row as the struct ``record``, to avoid name collisions.
    """
    return _read_live_rows(
        spark, folder, SlotMap.load(spark, f"{folder}/{MAP_FOLDER}", version)
    )


def _read_live_rows(spark: SparkSession, folder: str, slot_map: SlotMap) -> DataFrame:
    schema = f"virtual_slot int, place bigint, record struct<{slot_map.record_columns}>, shard int"
    tables = [
        spark.read.schema(schema)
        .parquet(f"{folder}/{table}")
        .withColumn("table", lit(table))
        for table in sorted(set(slot_map.table_of))
    ]
    slots = create_local_table(
        spark,
        zip(count(), slot_map.table_of, slot_map.first_positions()),
        "virtual_slot int, table string, slot_start bigint",
    )
    all_rows = reduce(DataFrame.unionByName, tables)
    live_rows = all_rows.join(broadcast(slots), ["virtual_slot", "table"])
    return live_rows.selectExpr(
        "virtual_slot", "slot_start + place AS position", "record", "shard"
    )


def _write_table(records: DataFrame, slot_map: SlotMap, folder: str) -> str:
    """Write whole slots to a new table and return its name. ``place`` is the in-slot row index."""
    spark = records.sparkSession
    n_tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_bytes = min(
        MAX_FILE_BYTES, sum(stats.n_bytes for stats in slot_map.loads) // n_tasks
    )
    schema = "virtual_slot int, shard int, part int"
    parts = create_local_table(spark, _parts(slot_map, target_bytes), schema)
    slot_window = Window.partitionBy("shard", "part", "virtual_slot").orderBy(
        "record.doc_id", xxhash64("record.text")
    )
    row_idx = (row_number().over(slot_window) - 1).cast("long").alias("place")
    partitioned = records.join(broadcast(parts), "virtual_slot").repartition(
        "shard", "part"
    )
    indexed = partitioned.select("virtual_slot", row_idx, "record", "shard")
    table = f"shards-{slot_map.version}-{uuid.uuid4().hex[:12]}"
    indexed.write.parquet(f"{folder}/{table}", partitionBy="shard")
    return table


def _parts(slot_map: SlotMap, target_bytes: int) -> list[tuple[int, int, int]]:
    """Split each shard into slot ranges, one per write task, identified by their first slot."""
    part_ids = [0] * slot_map.n_shards
    part_sizes = [0] * slot_map.n_shards
    parts = []
    for slot, (shard, stats) in enumerate(zip(slot_map.shard_of, slot_map.loads)):
        if part_sizes[shard] >= target_bytes:
            part_ids[shard], part_sizes[shard] = slot, 0
        parts.append((slot, shard, part_ids[shard]))
        part_sizes[shard] += stats.n_bytes
    return parts
