"""Readers for public tokenizer vocabulary files, which are only needed on the driver."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's space marker and WordPiece's prefix for pieces that continue a word.
SPACE_MARKER = "▁"
CONTINUATION_PREFIX = "##"


def read_model(path: str | None = None) -> bytes:
    """Read a serialised SentencePiece model, by default from the ``TOKENIZER_DIR`` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def text_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Map text pieces to their ids, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    return {model.id_to_piece(i): i for i in ids}


def read_word_pieces(path: str | None = None) -> list[str]:
    """Read word pieces, prefixing those that start a word with a space.

    A ``.txt`` file is a WordPiece list with one piece per line; any other is a SentencePiece model.
    """
    if path and path.endswith(".txt"):
        lines = Path(path).read_text("utf-8").split("\n")
        return [
            f" {line}".removeprefix(f" {CONTINUATION_PREFIX}") for line in lines if line
        ]
    pieces = text_pieces(SentencePieceProcessor(model_proto=read_model(path)))
    return [piece.replace(SPACE_MARKER, " ") for piece in pieces]
