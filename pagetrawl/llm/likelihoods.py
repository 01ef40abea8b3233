"""Log-likelihoods of texts under two Kneser-Ney models with any number of bigrams.

Frequent bigrams are serialized with the tasks. The rest are stored in a table and joined to the
texts. Each stored bigram scales the backoff probability by its own factor, so its log-likelihood
contribution can be added afterwards and the result does not depend on where it is stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, sha2, try_divide, unhex, zeroifnull
from pyspark.sql.types import StructType

from pagetrawl.llm.batches import limit_batch_size
from pagetrawl.llm.frames import store
from pagetrawl.llm.kneser_ney import (
    FILTER_SLOTS,
    ClassModels,
    extract_bigrams,
    filter_slot,
)

CLASSES = ("ordinary", "toxic")
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class BigramTable:
    """Per-class log-likelihood gains of each stored ``bigram``, with a membership prefilter."""

    gains: DataFrame
    is_filled: np.ndarray

    @classmethod
    def of(
        cls, counts: DataFrame, models: ClassModels, context_counts: np.ndarray
    ) -> "BigramTable":
        """Build the table from ``(bigram, ordinary, toxic)`` rows and the counts of all contexts."""

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bigrams = batch["bigram"].to_numpy()
                class_counts = np.stack([batch[name] for name in CLASSES], 1)
                gains = dict(
                    zip(
                        CLASSES,
                        models.log_gains(bigrams, class_counts, context_counts).T,
                    )
                )
                yield pa.record_batch(
                    {"bigram": bigrams, "slot": filter_slot(bigrams)} | gains
                )

        schema = "bigram bigint, slot bigint, ordinary double, toxic double"
        gains, _ = store(counts.mapInArrow(compute_gains, schema))
        is_filled = np.zeros(FILTER_SLOTS, bool)
        is_filled[gains.select("slot").distinct().toArrow()["slot"].to_numpy()] = True
        return cls(gains.drop("slot"), is_filled)

    def gains_of(self, texts: DataFrame) -> DataFrame:
        """Sum the gains for each ``text_key`` whose ``text`` contains a stored bigram."""
        is_filled = self.is_filled

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
                row_ids, bigrams = extract_bigrams(batch["text"])
                is_candidate = is_filled[filter_slot(bigrams)]
                candidates = pa.table(
                    {"row": row_ids[is_candidate], "bigram": bigrams[is_candidate]}
                )
                counts = candidates.group_by(["row", "bigram"]).aggregate(
                    [([], "count_all")]
                )
                keys = pa.chunked_array([batch["text_key"]]).take(counts["row"])
                columns = {
                    "text_key": keys,
                    "bigram": counts["bigram"],
                    "n": counts["count_all"],
                }
                yield from pa.table(columns).to_batches()

        bigram_counts = texts.mapInArrow(
            count_bigrams, "text_key binary, bigram bigint, n bigint"
        )
        # Identical texts produce identical rows, so deduplicate to avoid double counting.
        matched_gains, _ = store(bigram_counts.join(self.gains, "bigram").distinct())
        sums = [F.sum(col("n") * col(name)).alias(name) for name in CLASSES]
        return matched_gains.groupBy("text_key").agg(*sums)


def with_likelihoods(
    texts: DataFrame, models: ClassModels, table: BigramTable | None
) -> DataFrame:
    """Add a ``likelihoods`` struct with the token count and both mean log-likelihoods of ``text``.

    No shuffle is needed when ``table`` is None.
    """
    scored = texts.withColumn(
        "likelihoods", _likelihoods_without_shuffle("text", models)
    )
    if table is None:
        return scored
    join_key = unhex(sha2("text", 256)).alias("text_key")
    adjusted = base = col("likelihoods")
    for name in CLASSES:
        gain = zeroifnull(try_divide(name, base["n_tokens"]))
        adjusted = adjusted.withField(
            f"{name}_likelihood", base[f"{name}_likelihood"] + gain
        )
    return (
        scored.select("*", join_key)
        .join(table.gains_of(texts.select(join_key, "text")), "text_key", "left")
        .select(*texts.columns, adjusted.alias("likelihoods"))
    )


def _likelihoods_without_shuffle(text_col: str, models: ClassModels) -> Column:
    schema = StructType.fromDDL(
        "n_tokens bigint, ordinary_likelihood double, toxic_likelihood double"
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = limit_batch_size(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        field_chunks = zip(
            *(models.mean_log_likelihoods(batch["text"]) for batch in batches)
        )
        return pa.StructArray.from_arrays(
            list(map(np.concatenate, field_chunks)), schema.names
        )

    return arrow_udf(score_texts, schema)(text_col)
