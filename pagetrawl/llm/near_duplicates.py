"""Near-duplicate clustering with HyperMinHash.

Documents with identical shingle sets are deduplicated first. The rest become candidates if they
share an LSH band, and are linked if they pass the corrected Jaccard estimate and then an exact
set comparison.

Candidate pairs are never shuffled. Candidates are grouped into *tiles* of bounded size, where a
task skips pairs that are already connected and emits only a spanning forest. A bucket too large
for one tile is split into blocks that each include its leader (the smallest ``doc_id``), which
connects a group of near-duplicates in linear time. Documents still outside the bucket's largest
component are then compared with every block, so no link is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from pagetrawl.functions.arrays import lengths_to_offsets, concat_ranges
from pagetrawl.llm.batches import bytes_and_offsets, limit_batch_size
from pagetrawl.llm.components import connected_components
from pagetrawl.llm.frames import select_texts_with_id, materialize_lookup_table, store
from pagetrawl.llm.hyperminhash import (
    LshBanding,
    estimate_jaccard,
    compute_registers,
    shingle_sets,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Probability that a pair exactly at the threshold shares no band.
MISS_RATE = 1e-5
# A candidate is verified unless its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5
# Target block size in shingles, including a fixed overhead for each document's sketch.
BLOCK_SHINGLES = 2**18
_SKETCH_SHINGLES = 256
_BATCH_BYTES = 2 * 2**20
_BUCKET_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, bands array<bigint>, set_digest binary"
)
_TILE_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, bands array<bigint>, registers binary, shingles binary"


def sketch_documents(
    docs: DataFrame,
    shingle_words: int,
    banding: LshBanding,
    schema: str = _BUCKET_SKETCH_SCHEMA,
) -> DataFrame:
    """Compute each document's sketch and return the columns named in ``schema``.

    The available columns are ``doc_id``, ``n_shingles``, the packed ``shingles`` with their
    ``set_digest``, and the packed ``registers`` with their ``bands``.
    """
    column_names = StructType.fromDDL(schema).names

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
            sets = shingle_sets(batch["text"], shingle_words)
            registers = compute_registers(sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "shingles": [shingles.tobytes() for shingles in sets],
                    "set_digest": [xxh3_128_digest(shingles) for shingles in sets],
                    "registers": [row.tobytes() for row in registers],
                    "bands": list(banding.keys(registers)),
                }
            ).select(column_names)

    return select_texts_with_id(docs).mapInArrow(sketch_batches, schema)


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_percent`` percent (inclusive). The smallest id in each connected component becomes its
    ``component_id`` and is marked as kept. Null texts and texts with no words are never linked.
    Duplicate rows get identical results, and rows with a null id are dropped. Texts are never
    truncated.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the threshold lies from 1 to 100 percent"
        )
    banding = LshBanding(min_percent / 100, MISS_RATE)
    sketches, _ = store(sketch_documents(docs, shingle_words, banding))
    by_digest = sketches.filter("n_shingles > 0").groupBy("set_digest")
    digest_stats = by_digest.agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    duplicate_sets = materialize_lookup_table(
        digest_stats.filter("n > 1").drop("n"), row_bytes="64"
    )
    canonical_ids = sketches.join(duplicate_sets, "set_digest", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS stand_in", "bands"
    )
    buckets = _candidate_buckets(
        canonical_ids.filter("doc_id = stand_in AND n_shingles > 0")
    )
    candidate_docs = docs.join(
        materialize_lookup_table(buckets.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    candidates, _ = store(
        sketch_documents(candidate_docs, shingle_words, banding, _TILE_SKETCH_SCHEMA)
    )
    candidates = candidates.filter("n_shingles > 0")
    components = _link_buckets(buckets, candidates, min_percent, block_shingles)
    return (
        canonical_ids.join(
            components.withColumnRenamed("doc_id", "stand_in"), "stand_in", "left"
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, stand_in) AS component_id"
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(band, doc_id, weight, leader)`` for each member of a multi-document bucket."""
    weight = (col("n_shingles") + _SKETCH_SHINGLES).alias("weight")
    members = sketches.select(explode("bands").alias("band"), "doc_id", weight)
    sizes = members.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    return store(
        members.join(materialize_lookup_table(sizes.filter("n > 1").drop("n")), "band")
    )[0]


def _link_buckets(
    buckets: DataFrame, candidates: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Return the connected components of the linked candidates.

    Buckets with the same leader are grouped into a ``family`` and tiled only once.
    """
    members = buckets.select(
        col("leader").alias("family"), "doc_id", "weight"
    ).distinct()
    members, _ = store(members.filter("doc_id != family"))
    families, metrics = store(
        members.groupBy("family").agg(
            ceil(F.sum("weight") / block_shingles).alias("n_blocks")
        ),
        n_cut="count_if(n_blocks > 1)",
    )
    blocks = members.join(families, "family").select(
        "family", _block_id("n_blocks"), "doc_id"
    )
    leaders = families.selectExpr(
        "family", "explode(sequence(0, n_blocks - 1))", "family"
    )
    tiles = blocks.union(leaders).selectExpr(
        "struct(family, block) AS tile", "doc_id", "doc_id AS label"
    )
    components = connected_components(_link_tiles(tiles, candidates, min_percent))
    if not metrics["n_cut"]:
        return components

    split_families = families.filter("n_blocks > 1").select(
        col("family").alias("leader")
    )
    labelled = (
        buckets.join(split_families, "leader", "left_semi")
        .join(components, "doc_id", "left")
        .selectExpr(
            "band", "doc_id", "weight", "coalesce(component_id, doc_id) AS label"
        )
    )
    unresolved, metrics = _multi_class_buckets(labelled)
    if metrics["n_rows"]:
        unresolved, metrics = _multi_class_buckets(
            _prune_candidates(unresolved, candidates, min_percent)
        )
    if not metrics["n_rows"]:
        return components
    edges = _link_tiles(
        _outsider_tiles(unresolved, block_shingles), candidates, min_percent
    )
    merged = connected_components(edges)
    relabelled = components.join(
        merged.toDF("component_id", "smaller"), "component_id", "left"
    )
    return merged.union(
        relabelled.select("doc_id", coalesce("smaller", "component_id"))
    )


def _block_id(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("family", "doc_id"), n_blocks).alias("block")


def _multi_class_buckets(labelled: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize members of multi-component buckets, with the largest component as ``family``."""
    labelled, _ = store(labelled.select("band", "doc_id", "weight", "label"))
    largest = F.max(struct("count", "label"))["label"].alias("family")
    by_bucket = labelled.groupBy("band", "label").count().groupBy("band")
    unresolved = by_bucket.agg(largest, count("*").alias("n")).filter("n > 1").drop("n")
    return store(labelled.join(materialize_lookup_table(unresolved), "band"))


def _prune_candidates(
    members: DataFrame, candidates: DataFrame, min_percent: int
) -> DataFrame:
    """Drop members that cannot match within their bucket, such as pages sharing only a template.

    A shingle unique to one member adds to every union but to no intersection. A member's unique
    shingle count and the bucket's minimum such count therefore give an upper bound on its
    Jaccard similarity.
    """

    def unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "shingles", _BATCH_BYTES):
            data, offsets = bytes_and_offsets(batch["shingles"])
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets) // 8)
            yield pa.record_batch({"doc_id": doc_ids, "shingle": data.view(np.int64)})

    sketches = candidates.join(
        materialize_lookup_table(members.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    unique_counts = (
        sketches.select("doc_id", "shingles")
        .mapInArrow(unpack_shingles, "doc_id bigint, shingle bigint")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    members = members.join(
        materialize_lookup_table(unique_counts), "doc_id", "left"
    ).fillna(0, ["n_private"])
    min_unique_counts = materialize_lookup_table(
        members.groupBy("band").agg(F.min("n_private").alias("fewest"))
    )
    size = col("weight") - _SKETCH_SHINGLES
    can_match = 100 * (size - col("n_private")) >= min_percent * (size + col("fewest"))
    return members.join(min_unique_counts, "band").filter(can_match)


def _outsider_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair each outsider block with every block in its family.

    Outsiders are members outside the main component, and their blocks are numbered first. Pairs
    of main-component blocks are already connected and need no tile.
    """
    members, _ = store(members.drop("band").distinct())
    is_outsider = expr("label != family")
    n_outer = col("n_outer")
    n_main = col("n_main")
    block_counts = members.groupBy("family").agg(
        ceil(F.sum(when(is_outsider, col("weight"))) / block_shingles).alias("n_outer"),
        ceil(F.sum(when(~is_outsider, col("weight"))) / block_shingles).alias("n_main"),
    )
    block = when(is_outsider, _block_id(n_outer)).otherwise(n_outer + _block_id(n_main))
    partner_blocks = sequence(
        lit(0), n_outer + when(is_outsider, n_main).otherwise(0) - 1
    )
    tile = struct("family", least(block, "partner"), greatest(block, "partner"))
    paired = members.join(materialize_lookup_table(block_counts), "family").withColumn(
        "partner", explode(partner_blocks)
    )
    return paired.select(tile.alias("tile"), "doc_id", "label")


def _link_tiles(tiles: DataFrame, candidates: DataFrame, min_percent: int) -> DataFrame:
    """Return the new spanning forest edges within each tile of ``(tile, doc_id, label)`` rows."""

    def find_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_numpy()
        new_labels = _tile_classes(tile, old_labels.copy(), min_percent)
        changed = new_labels != old_labels
        return pa.table({"doc_id": old_labels[changed], "linked": new_labels[changed]})

    tile_sketches = candidates.join(
        materialize_lookup_table(tiles, row_bytes="64"), "doc_id"
    )
    return tile_sketches.groupBy("tile").applyInArrow(
        find_edges, "doc_id bigint, linked bigint"
    )


def _tile_classes(tile: pa.Table, labels: np.ndarray, min_percent: int) -> np.ndarray:
    """Merge near-duplicates' labels, filtering by shared band, then estimated and exact Jaccard."""
    n_docs, threshold = len(tile), min_percent / 100
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(n_docs, -1)
    packed, _ = bytes_and_offsets(tile["registers"].combine_chunks())
    registers = packed.view("<u2").reshape(n_docs, -1)
    packed, offsets = bytes_and_offsets(tile["shingles"].combine_chunks())
    encoded = pa.array(packed.view(np.int64)).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = offsets // 8
    sizes = np.diff(offsets)
    in_doc = np.zeros(len(encoded.dictionary), bool)

    for doc in range(n_docs - 1):
        others = doc + 1 + np.flatnonzero(labels[doc + 1 :] != labels[doc])
        others = others[(bands[others] == bands[doc]).any(1)]
        if not len(others):
            continue
        estimate, n = estimate_jaccard(
            registers[doc], sizes[doc], registers[others], sizes[others]
        )
        std_error = np.sqrt(max(threshold * (1 - threshold), 0.01) / n)
        others = others[estimate >= threshold - ESTIMATE_MARGIN * std_error]
        doc_shingles = shingles[offsets[doc] : offsets[doc + 1]]
        in_doc[doc_shingles] = True
        hits = in_doc[shingles[concat_ranges(offsets[others], sizes[others])]]
        in_doc[doc_shingles] = False
        n_shared = np.add.reduceat(
            hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        linked = others[
            100 * n_shared >= min_percent * (sizes[doc] + sizes[others] - n_shared)
        ]
        if len(linked):
            labels_to_merge = labels[np.append(linked, doc)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
