"""Two interpolated Kneser-Ney bigram models that back off to shared counts, implemented in NumPy.

Texts are lowercased and split into alphanumeric runs, then into tokens of up to five characters.
This lets words with the same stem share a token and handles scripts written without spaces. Tokens
are hashed into a fixed-size vocabulary. Arrays have one column per class: ordinary, then toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pagetrawl.functions.arrays import splitmix64, lengths_to_offsets, concat_ranges

TOKEN_CHARS = 5
VOCABULARY_BITS = 20
VOCABULARY_SIZE = 2**VOCABULARY_BITS
DISCOUNT = 0.75
FILTER_SLOTS = 2**22
_START_TOKEN = 0
_UNSEEN_COUNT = 0.01


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index and packed bigram, with the previous token in the high bits."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    lowered = [text.decode(errors="replace").lower() for text in raw]
    joined = f" {' '.join(lowered)}{' ' * TOKEN_CHARS}"
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    in_word = np.strings.isalnum(code_points.view("<U1"))
    code_points = code_points * in_word
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    n_tokens = -((boundaries[::2] - boundaries[1::2]) // TOKEN_CHARS)
    index_in_word = concat_ranges(np.zeros_like(n_tokens), n_tokens)
    starts = np.repeat(boundaries[::2], n_tokens) + TOKEN_CHARS * index_in_word

    hashes = (index_in_word == 0).astype(np.uint64)
    in_token = np.ones(len(starts), bool)
    for step in range(TOKEN_CHARS):
        code_point = code_points[step:][starts] * in_token
        in_token = code_point != 0
        hashes = hashes * np.uint64(0x100000001B3) + code_point
    tokens = (splitmix64(hashes) >> 64 - VOCABULARY_BITS).view(np.int64)

    offsets = np.searchsorted(
        starts, lengths_to_offsets(np.array([len(text) + 1 for text in lowered]))
    )
    contexts = np.append(_START_TOKEN, tokens)
    contexts[offsets] = _START_TOKEN
    row_ids = np.repeat(np.arange(len(lowered)), np.diff(offsets))
    return row_ids, contexts[:-1] << VOCABULARY_BITS | tokens


def _sum_by_token(tokens: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.bincount(tokens, column, VOCABULARY_SIZE) for column in values.T], 1
    )


def _discounted_probabilities(
    bigrams: np.ndarray, counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    totals = context_counts[bigrams >> VOCABULARY_BITS]
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)


@dataclass(frozen=True)
class ClassModels:
    """Per-class models: ``P(token | context) = own[bigram] + backoff[context] * lower[token]``."""

    bigrams: np.ndarray
    own: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    @classmethod
    def from_counts(
        cls,
        bigrams: np.ndarray,
        bigram_counts: np.ndarray,
        context_counts: np.ndarray,
        token_counts: np.ndarray,
        is_distinctive: np.ndarray,
        kept_elsewhere: np.ndarray | float = 0.0,
        repeats_elsewhere: np.ndarray | float = 0.0,
    ) -> "ClassModels":
        """Fit the models from counts of the sorted distinctive bigrams and all contexts and tokens.

        A distinctive bigram retains its discounted count and adds one to its token's continuation
        count; any other bigram adds its full count. Likewise, a distinctive token retains its
        discounted continuation count, and the remaining mass is pooled into a backoff distribution
        shared by both classes. Expressions too rare to estimate are thus equally likely in both.

        Distinctive bigrams stored outside the model are passed as aggregates: ``kept_elsewhere``
        sums their discounted counts per context, and ``repeats_elsewhere`` sums their occurrences
        beyond the first per token. See :meth:`log_gains`.
        """
        contexts, tokens = np.divmod(bigrams, VOCABULARY_SIZE)
        bigram_probs = _discounted_probabilities(bigrams, bigram_counts, context_counts)
        repeats = (
            _sum_by_token(tokens, np.maximum(bigram_counts - 1, 0)) + repeats_elsewhere
        )
        continuations = token_counts - repeats
        discounted = np.maximum(continuations - DISCOUNT, 0) * is_distinctive[:, None]
        shared_counts = (continuations - discounted).sum(
            1, keepdims=True
        ) + _UNSEEN_COUNT
        discounted /= np.maximum(continuations.sum(0), 1)
        unigram_probs = (
            discounted + (1 - discounted.sum(0)) * shared_counts / shared_counts.sum()
        )
        backoff = (
            1
            - _sum_by_token(contexts, bigram_probs)
            - kept_elsewhere / np.maximum(context_counts, 1)
        )
        return cls(
            bigrams,
            *(
                table.astype(np.float32)
                for table in (bigram_probs, backoff, unigram_probs)
            ),
        )

    def _backed_off(self, bigrams: np.ndarray) -> np.ndarray:
        contexts = bigrams >> VOCABULARY_BITS
        tokens = bigrams & VOCABULARY_SIZE - 1
        return self.backoff.take(contexts, 0) * self.lower.take(tokens, 0)

    def log_gains(
        self, bigrams: np.ndarray, bigram_counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        """Return each class's log-likelihood gain per occurrence of an externally stored bigram."""
        bigram_probs = _discounted_probabilities(bigrams, bigram_counts, context_counts)
        return np.log1p(bigram_probs / self._backed_off(bigrams))

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return ``P(token | context)`` for each bigram in both classes."""
        probs = self._backed_off(bigrams)
        # Few bigrams are distinctive, so a hash prefilter avoids most binary searches.
        prefilter = np.zeros(FILTER_SLOTS, bool)
        prefilter[filter_slot(self.bigrams)] = True
        candidates = np.flatnonzero(prefilter[filter_slot(bigrams)])
        indices = np.searchsorted(self.bigrams, bigrams[candidates]).clip(
            max=len(self.bigrams) - 1
        )
        is_match = self.bigrams[indices] == bigrams[candidates]
        probs[candidates[is_match]] += self.own[indices[is_match]]
        return probs

    def mean_log_likelihoods(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token counts and mean ordinary and toxic log-likelihoods (0 if no tokens)."""
        row_ids, bigrams = extract_bigrams(texts)
        n_tokens = np.bincount(row_ids, minlength=len(texts))
        log_probs = np.log(self.probabilities(bigrams)).T
        return n_tokens, *(
            np.bincount(row_ids, log_p, len(texts)) / n_tokens.clip(1)
            for log_p in log_probs
        )


def filter_slot(bigrams: np.ndarray) -> np.ndarray:
    """Hash each bigram to a prefilter slot, used to cheaply reject most non-members of a set."""
    return (bigrams + 3 * (bigrams >> VOCABULARY_BITS)) & FILTER_SLOTS - 1
