"""Toxicity scores from class-conditional Kneser-Ney language models.

Spark counts the bigrams of all labelled texts. An n-gram gets class-specific counts in the two
models only if it is *distinctive*: several times more frequent in one class, with strong evidence.
All others are smoothed through the shared backoff. A text's score is the difference between its
toxic and ordinary log-likelihood per token, calibrated to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    ln,
    rint,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from pagetrawl.functions.arrays import run_start_mask
from pagetrawl.llm.batches import limit_batch_size
from pagetrawl.llm.frames import (
    null_to_empty,
    materialize_lookup_table,
    store,
    select_texts,
)
from pagetrawl.llm.kneser_ney import (
    DISCOUNT,
    VOCABULARY_SIZE,
    VOCABULARY_BITS,
    ClassModels,
    extract_bigrams,
)
from pagetrawl.llm.likelihoods import CLASSES, BigramTable, with_likelihoods

# An n-gram is distinctive if its rates in the two classes differ by more than this factor, with
# a likelihood ratio above 100 against any rates within that factor, regardless of corpus size.
MIN_RATE_RATIO = 3.0
MIN_EVIDENCE = math.log(100)
# Maximum number of bigrams shipped to tasks. The rest are joined, which gives the same scores.
MAX_IN_MEMORY_BIGRAMS = 1_000_000

_BATCH_BYTES = 2 * 2**20
# A count key packs the kind of count into the high bits and a bigram or token into the low bits.
_KIND_SHIFT = 2 * VOCABULARY_BITS
_BIGRAM, _CONTEXT, _TOKEN, _TOKEN_DOCUMENTS = range(4)
# Calibration is linear in margins up to about this many nats per token, and logarithmic beyond.
_MARGIN_SCALE = 0.05
_BINS_PER_UNIT = 200


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that maps their margin to a score."""

    models: ClassModels
    further_bigrams: BigramTable | None
    slope: float
    intercept: float
    toxic_share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and both per-token log-likelihoods per row.

        The score depends only on the text, which is never truncated. A null text or one without
        tokens gets the toxic class prior. A score of exactly 0.5 predicts 1. Duplicate rows and
        rows with a null id are scored normally. Only ``further_bigrams`` cause a shuffle.
        """
        scored = self._scored(select_texts(docs)).select(
            "doc_id", "likelihoods.*", "score"
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows for which :meth:`score` predicts 0, with all their columns."""
        rows = docs.select(
            struct("*").alias("record"), null_to_empty("text").alias("text")
        )
        return self._scored(rows).filter("score < 0.5").select("record.*")

    def _scored(self, texts: DataFrame) -> DataFrame:
        probability = 1 / (1 + exp(-(self.slope * _margin() + self.intercept)))
        score = when(col("likelihoods.n_tokens") > 0, probability).otherwise(
            self.toxic_share
        )
        return with_likelihoods(texts, self.models, self.further_bigrams).withColumn(
            "score", score
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_carried: int = MAX_IN_MEMORY_BIGRAMS
) -> ToxicityModel:
    """Train a model on all documents labelled 0 or 1 in ``labels(doc_id, toxic)``.

    Other labels, including null, are ignored. Texts are deduplicated per label, and bigrams per
    text. Unless both classes are present, nothing is distinctive and all texts get the same score,
    below 0.5 if none is toxic. The number of distinctive bigrams is not capped; memory usage is
    bounded by the vocabulary size and ``max_carried``.
    """
    targets = (
        labels.filter("toxic IN (0, 1)")
        .selectExpr("doc_id", "toxic = 1 AS is_toxic")
        .distinct()
    )
    examples, metrics = store(
        select_texts(docs)
        .join(materialize_lookup_table(targets), "doc_id")
        .drop("doc_id")
        .distinct(),
        n_toxic="count_if(is_toxic)",
    )
    models, overflow = _fit_models(
        examples, metrics["n_rows"], metrics["n_toxic"], max_carried
    )
    bins = (
        with_likelihoods(examples, models, overflow)
        .withColumn("bin", rint(_margin() * _BINS_PER_UNIT))
        .groupBy("bin")
        .agg(count_if(~col("is_toxic")), count_if("is_toxic"))
    )
    margins, n_ordinary, n_toxic = (
        np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    toxic_share = (metrics["n_toxic"] + 0.5) / (metrics["n_rows"] + 2)
    calibration = _fit_logistic(
        margins / _BINS_PER_UNIT, n_ordinary, n_toxic, toxic_share
    )
    return ToxicityModel(models, overflow, *calibration, toxic_share)


def _margin() -> Column:
    difference = col("likelihoods.toxic_likelihood") - col(
        "likelihoods.ordinary_likelihood"
    )
    return asinh(difference / _MARGIN_SCALE)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class partial counts of every kind for each batch of examples."""
    for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        rows, bigrams = _distinct_per_row(*extract_bigrams(batch["text"]))
        contexts, tokens = np.divmod(bigrams, VOCABULARY_SIZE)
        occurrences = {
            _BIGRAM: (rows, bigrams),
            _CONTEXT: (rows, contexts),
            _TOKEN: (rows, tokens),
            _TOKEN_DOCUMENTS: _distinct_per_row(rows, tokens),
        }
        for kind, (row_indices, keys) in occurrences.items():
            labelled_keys = np.sort(keys << 1 | is_toxic[row_indices])
            run_starts = np.flatnonzero(run_start_mask(labelled_keys >> 1))
            n_toxic = np.add.reduceat(labelled_keys & 1, run_starts)
            yield pa.record_batch(
                {
                    "key": kind << _KIND_SHIFT | labelled_keys[run_starts] >> 1,
                    "ordinary": np.diff(run_starts, append=len(labelled_keys))
                    - n_toxic,
                    "toxic": n_toxic,
                }
            )


def _distinct_per_row(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(rows << _KIND_SHIFT | keys)
    packed = packed[run_start_mask(packed)]
    return packed >> _KIND_SHIFT, packed & 2**_KIND_SHIFT - 1


def _log_likelihood_ratio(toxic_share: float) -> Column:
    """Return an n-gram's log-likelihood ratio against the closest non-distinctive class rates."""
    if not 0 < toxic_share < 1:
        return lit(0.0)
    odds = toxic_share / (1 - toxic_share)
    lower, upper = (
        lit(x / (1 + x)) for x in (odds / MIN_RATE_RATIO, odds * MIN_RATE_RATIO)
    )
    ordinary = col("ordinary")
    toxic = col("toxic")
    observed = toxic / (ordinary + toxic)
    expected = least(greatest(observed, lower), upper)
    terms = (
        toxic * ln(observed / expected),
        ordinary * ln((1 - observed) / (1 - expected)),
    )
    return zeroifnull(terms[0]) + zeroifnull(terms[1])


def _fit_models(
    examples: DataFrame, n_texts: int, n_toxic: int, max_carried: int
) -> tuple[ClassModels, BigramTable | None]:
    toxic_share = n_toxic / max(n_texts, 1)
    is_distinctive = f"evidence > {MIN_EVIDENCE}"
    counts, metrics = store(
        examples.mapInArrow(
            _partial_counts, "key bigint, ordinary bigint, toxic bigint"
        )
        .groupBy("key")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .withColumns(
            {
                "kind": shiftright("key", _KIND_SHIFT),
                "evidence": _log_likelihood_ratio(toxic_share),
            }
        )
        .filter(f"kind != {_BIGRAM} OR {is_distinctive}"),
        n_bigrams=f"count_if(kind = {_BIGRAM})",
        n_uses=f"sum(if(kind = {_BIGRAM}, ordinary + toxic, 0))",
    )
    bigrams = counts.filter(f"kind = {_BIGRAM}")
    contexts = _dense_token_counts(counts.filter(f"kind = {_CONTEXT}"))
    tokens = _dense_token_counts(counts.filter(f"kind = {_TOKEN}"))
    distinctive = _dense_token_counts(
        counts.filter(f"kind = {_TOKEN_DOCUMENTS} AND {is_distinctive}")
    ).any(1)
    if metrics["n_bigrams"] <= max_carried:
        return (
            ClassModels.from_counts(
                *_collect_counts(bigrams), contexts, tokens, distinctive
            ),
            None,
        )

    # Fewer than max_carried bigrams can each exceed 1 / max_carried of all occurrences.
    is_in_memory = (col("ordinary") + col("toxic")) * max_carried > metrics["n_uses"]
    overflow = bigrams.filter(~is_in_memory).select(
        col("key").alias("bigram"), *CLASSES
    )
    models = ClassModels.from_counts(
        *_collect_counts(bigrams.filter(is_in_memory)),
        contexts,
        tokens,
        distinctive,
        kept_elsewhere=_sum_excess_counts(
            overflow, shiftright("bigram", VOCABULARY_BITS), DISCOUNT
        ),
        repeats_elsewhere=_sum_excess_counts(
            overflow, col("bigram") % VOCABULARY_SIZE, 1
        ),
    )
    return models, BigramTable.of(overflow, models, contexts)


def _collect_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys, *class_counts = (
        counts.select("key", *CLASSES).toArrow().sort_by("key").columns
    )
    return keys.to_numpy() & 2**_KIND_SHIFT - 1, np.stack(class_counts, 1)


def _dense_token_counts(counts: DataFrame) -> np.ndarray:
    tokens, class_counts = _collect_counts(counts)
    dense = np.zeros((VOCABULARY_SIZE, 2))
    dense[tokens] = class_counts
    return dense


def _sum_excess_counts(
    bigrams: DataFrame, token: Column, threshold: float
) -> np.ndarray:
    """Sum the amounts by which bigram counts exceed ``threshold``, per token and class."""
    sums = [
        F.sum(greatest(col(name) - threshold, lit(0))).alias(name) for name in CLASSES
    ]
    return _dense_token_counts(bigrams.groupBy(token.alias("key")).agg(*sums))


def _fit_logistic(
    margins: np.ndarray, n_ordinary: np.ndarray, n_toxic: np.ndarray, toxic_share: float
) -> tuple[float, float]:
    """Fit slope and intercept by damped Newton steps, weakly regularised to the class prior."""
    features = np.stack([margins, np.ones_like(margins)], 1)
    prior = np.array([0, np.log(toxic_share / (1 - toxic_share))])
    reg_param = 0.01
    weights, n_texts = prior, n_ordinary + n_toxic

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = reg_param * np.sum((weights - prior) ** 2) / 2
        return n_texts @ np.logaddexp(0, logits) - n_toxic @ logits + penalty

    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (n_texts * probs - n_toxic) + reg_param * (
            weights - prior
        )
        hessian = (
            features.T * n_texts * probs * (1 - probs)
        ) @ features + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        candidate = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(candidate) > loss(weights) - 1e-9:
            return float(weights[0]), float(weights[1])
        weights = candidate
