"""SentencePiece tokenization of batches and chunks, with max-plus operations to combine chunks.

The *state* at a chunk boundary is the piece covering the first character after the boundary. It
is represented by the piece's character counts before and after the boundary. Each boundary has
only a few candidate states.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from pagetrawl.functions.arrays import run_start_mask
from pagetrawl.llm.batches import bytes_and_offsets, binary_array_from_offsets
from pagetrawl.llm.vocabularies import SPACE_MARKER, text_pieces

State = tuple[int, int]

# Appending this normalizer_spec field to a serialised model overrides the model's own settings,
# disabling the character map, dummy prefix and whitespace trimming.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_IMPOSSIBLE_SCORE = -1e30


class PieceCodec:
    """Tokenizes normalised text with SentencePiece, in full or between two boundary states."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        self._ids = text_pieces(self._model)
        self._scores = np.array(
            [self._model.get_score(i) for i in range(len(self._model))]
        )
        self._pieces_stay_in_words = not any(
            SPACE_MARKER in p.lstrip(SPACE_MARKER) for p in self._ids
        )
        self.longest_piece = max(map(len, self._ids))

    def normalise(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalisation, which replaces spaces with the space marker."""
        raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return [
            self._model.normalize(text.decode(errors="replace")) for text in raw_texts
        ]

    def segment(self, texts: list[str]) -> pa.ListArray:
        """Encode normalised texts as token ids.

        If no piece spans multiple words, each distinct word is encoded only once.
        """
        data, text_offsets = bytes_and_offsets(pa.array(texts, pa.large_string()))
        word_offsets = np.sort(np.append(text_offsets, self._word_starts(data)))
        word_offsets = word_offsets[run_start_mask(word_offsets)]
        words = binary_array_from_offsets(data, word_offsets).dictionary_encode()
        distinct_words = (
            words.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = (
            self._segmenter.encode(distinct_words, num_threads=1)
            if distinct_words
            else []
        )
        ids = pa.array(encoded, pa.list_(pa.int32())).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def decode(self, ids: np.ndarray | None) -> str | None:
        """Decode token ids, returning None if ``ids`` is None or any id is null or out of range."""
        if ids is None or not np.all((ids >= 0) & (ids < len(self._scores))):
            return None
        return self._model.decode(ids.astype(np.int32).tolist()) if len(ids) else ""

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        if not self._pieces_stay_in_words:
            return np.empty(0, np.int64)
        first_byte, second_byte, third_byte = SPACE_MARKER.encode()
        offsets = np.flatnonzero(data[:-2] == first_byte)
        offsets = offsets[
            (data[offsets + 1] == second_byte) & (data[offsets + 2] == third_byte)
        ]
        return offsets[np.diff(offsets, prepend=-1) != 3]

    def states(self, text: str, pos: int) -> list[State]:
        """Return the candidate states at ``pos``, or one empty state at the end of the text."""
        if pos == len(text):
            return [(0, 0)]
        return [
            (before, after)
            for before in range(min(pos + 1, self.longest_piece))
            for after in range(1, min(len(text) - pos, self.longest_piece - before) + 1)
            if before + after == 1 or text[pos - before : pos + after] in self._ids
        ]

    def transfer_matrix(self, text: str, start: int, end: int) -> np.ndarray:
        """Compute the path score from each state at ``start`` to each state at ``end``.

        Two states are connected if the model's segmentation of the text they span begins and ends
        with their pieces. Every subpath of an optimal unigram path or a byte-pair encoding is such
        a segmentation, so the highest-scoring path through all chunks matches the segmentation of
        the whole document.
        """
        entry_states = self.states(text, start)
        exit_states = self.states(text, end)
        text, end = self._without_inner_words(text, start, end)
        prefixes = self._spellings(text, start, entry_states)
        suffixes = self._spellings(text, end, exit_states)
        spans = {
            (before, after) for before, _ in entry_states for _, after in exit_states
        }
        paths = {
            (b, a): self._segmenter.encode(text[start - b : end + a]) for b, a in spans
        }
        matrix = np.full((len(entry_states), len(exit_states)), _IMPOSSIBLE_SCORE)
        for row, ((before, _), prefix) in enumerate(zip(entry_states, prefixes)):
            for column, ((_, after), suffix) in enumerate(zip(exit_states, suffixes)):
                path = paths[before, after]
                suffix_start = len(path) - len(suffix)
                if path[: len(prefix)] == prefix and path[suffix_start:] == suffix:
                    matrix[row, column] = self._scores[path[:suffix_start]].sum()
        return matrix

    def _spellings(self, text: str, pos: int, states: list[State]) -> list[list[int]]:
        """Return each state's token ids. An out-of-vocabulary character may have several."""
        pieces = [text[pos - before : pos + after] for before, after in states]
        return [
            [self._ids[p]] if p in self._ids else self._segmenter.encode(p)
            for p in pieces
        ]

    def _without_inner_words(self, text: str, start: int, end: int) -> tuple[str, int]:
        """Drop whole words that overlap no boundary state; they add the same score to every path."""
        inner_start = start + self.longest_piece
        inner_end = max(0, end - self.longest_piece)
        inner = text[inner_start:inner_end].lstrip(SPACE_MARKER)
        if not self._pieces_stay_in_words or SPACE_MARKER not in inner:
            return text, end
        drop_start = inner_end - len(inner) + inner.find(SPACE_MARKER)
        drop_end = (
            inner_end
            - len(inner)
            + len(inner[: inner.rfind(SPACE_MARKER)].rstrip(SPACE_MARKER))
        )
        return text[:drop_start] + text[drop_end:], end - (drop_end - drop_start)

    def between(self, text: str, start: int, end: int, entry: int, leaving: int) -> str:
        """Return a chunk's text from its entry piece (inclusive) to its exit piece (exclusive)."""
        start_shift, _ = self.states(text, start)[entry]
        end_shift, _ = self.states(text, end)[leaving]
        return text[start - start_shift : end - end_shift]


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices over the max-plus semiring. The operation is associative."""
    return (left[:, :, None] + right[None, :, :]).max(1)


def viterbi_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary of the highest-scoring path, using a balanced tree scan.

    The up-sweep multiplies adjacent matrices. Given the states at both ends of each product, the
    down-sweep picks the best state between its two factors. Ties go to the lowest index.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = viterbi_states(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
