"""Phrase and proximity search. Requires an index with ``positions`` and ``offsets``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from pagetrawl.functions.scoring import HITS_PER_QUERY
from pagetrawl.operators.grouping import top_k_per_group
from pagetrawl.operators.index import InvertedIndex
from pagetrawl.operators.search.matching import Matcher
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.scratch import materialize

_SENTINEL_POSITION = 2**62
# One occurrence of a query term, with the position of that term's next occurrence.
_TOKEN_SCHEMA = "struct<position: bigint, offset: bigint, next: bigint>"


def find_phrase_matches(batch: QueryBatch, index: InvertedIndex) -> DataFrame:
    """Return each page's phrase count and first offset for an ordered batch's multi-word queries.

    Subtracting a word's index in the phrase from its positions gives the candidate start positions.
    """
    matches = Matcher(batch.slots().filter("n_terms > 1"), index).matches(
        expr(
            "collect_list(transform(positions, position -> position - slot)) AS allowed"
        ),
        expr(
            "collect_list(if(slot = 0, struct(positions, offsets), NULL)) AS first_word"
        ),
    )
    first_match_index = (
        "int(array_position(first_word[0].positions, array_min(starts)))"
    )
    return (
        matches.withColumn(
            "starts", aggregate("allowed", get("allowed", 0), array_intersect)
        )
        .filter("size(starts) > 0")
        .selectExpr(
            "query_key",
            "doc_id",
            "bigint(size(starts)) AS occurrences",
            f"element_at(first_word[0].offsets, {first_match_index}) AS first_offset",
        )
    )


def get_proximity_hits(
    batch: QueryBatch, index: InvertedIndex, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return the top ``k`` pages per multi-term query by shortest passage containing all terms."""
    next_positions = (
        f"array_append(slice(positions, 2, size(positions)), {_SENTINEL_POSITION})"
    )
    matches = Matcher(batch.terms().filter("n_terms > 1"), index).matches(
        expr(
            f"flatten(collect_list(arrays_zip(positions, offsets, {next_positions}))) AS tokens"
        ),
        expr("max(positions[0]) AS first_end"),
    )
    tokens = sort_array("tokens").cast(f"array<{_TOKEN_SCHEMA}>")
    initial_state = _build_passage_state(
        col("first_end"), lit(_SENTINEL_POSITION), lit(_SENTINEL_POSITION)
    )
    passages = matches.withColumn(
        "shortest", aggregate(tokens, initial_state, _update_passage_state)["best"]
    )
    spans = passages.select("query_key", "doc_id", "shortest.*")
    return materialize(
        top_k_per_group(spans, ["query_key"], ["span", "doc_id"], k, "hit_no")
    )


def _build_passage_state(end: Column, span: Column, start_offset: Column) -> Column:
    best = struct(span.alias("span"), start_offset.alias("start_offset"))
    return struct(end.alias("end"), best.alias("best"))


def _update_passage_state(state: Column, token: Column) -> Column:
    """Evaluate the passage starting at ``token``. Later ones must cover its term's next occurrence."""
    candidate = _build_passage_state(
        state["end"], state["end"] - token["position"] + 1, token["offset"]
    )
    return struct(
        greatest(state["end"], token["next"]).alias("end"),
        least(state["best"], candidate["best"]).alias("best"),
    )
