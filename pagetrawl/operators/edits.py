"""Apply a page change feed whose edits may be late, duplicated or out of order.

A *version* is a page's state after one edit: ``doc_id``, ``edit_id``, ``edited_at``, ``deleted``
and any page columns. A page from the dump is the base version: it has a null ``edit_id`` and is
older than all other versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from pagetrawl.operators.grouping import first_row_per_group
from pagetrawl.operators.pages import parse_records
from pagetrawl.sources.keyed import SHARD_COLUMN
from pagetrawl.sources.scratch import materialize

VERSION_SCHEMA = "doc_id bigint, edit_id bigint, edited_at timestamp, deleted boolean"


def parse_edits(edits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse edits into versions; all but deletes and valid puts get a rejection ``reason``."""
    kind = col("edit_kind")
    records = edits.withColumn("page_xml", when(kind != "delete", col("page_xml")))
    parsed = parse_records(records, columns)
    reason = when(kind == "put", col("reason")).when(kind != "delete", "unknown_kind")
    return parsed.withColumns({"reason": reason, "deleted": kind == "delete"})


def dump_versions(pages: DataFrame) -> DataFrame:
    """Convert the pages of a dump to base versions."""
    return pages.withColumns(
        {
            "edit_id": lit(None).cast("bigint"),
            "edited_at": lit(None).cast("timestamp"),
            "deleted": lit(False),
        }
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each page by ``edited_at``, breaking ties by ``edit_id``."""
    # Including the shard in the grouping key lets a downstream lookup prune the underlying scan.
    group_keys = [name for name in ("doc_id", SHARD_COLUMN) if name in edits.columns]
    return first_row_per_group(edits, group_keys, [desc("edited_at"), desc("edit_id")])


def current_versions(versions: DataFrame) -> DataFrame:
    """Return each page's latest version, keeping tombstones so late edits cannot undo a delete.

    Only edited versions are ranked; base versions go through an anti join.
    """
    edited = versions.filter("edit_id IS NOT NULL")
    edited_ids = materialize(edited.select("doc_id").distinct())
    unchanged = versions.filter("edit_id IS NULL").join(
        edited_ids, "doc_id", "left_anti"
    )
    return unchanged.unionByName(latest_edits(edited))


def apply_edits(pages: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply valid, materialized edits as upserts and deletes, keeping the columns of ``pages``."""
    latest = materialize(latest_edits(edits))
    unchanged = pages.join(latest, "doc_id", "left_anti")
    return unchanged.unionByName(latest.filter("NOT deleted").select(pages.columns))


def newer_edits(edits: DataFrame, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edits newer than the page's ``existing`` version, and the live rows they replace."""
    latest = materialize(latest_edits(edits))
    version_key = struct("edited_at", "edit_id")
    existing_keys = existing.filter("edit_id IS NOT NULL").select(
        "doc_id", version_key.alias("known")
    )
    newer = (
        latest.join(existing_keys, "doc_id", "left")
        .filter(col("known").isNull() | (version_key > col("known")))
        .drop("known")
    )
    return newer, existing.filter("NOT deleted").join(newer, "doc_id", "left_semi")
