from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pagetrawl.llm.piece_codec import PieceCodec, viterbi_states
from pagetrawl.llm.pieces import decode_documents, encode_documents
from pagetrawl.llm.queries import encoded_documents
from pagetrawl.llm.vocabularies import read_model
from pagetrawl.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    get_sample_dir,
    read_sample_rows,
)

# Serialized trainer_spec field that sets the model type to unigram without changing the pieces.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"
FRAGMENTS = [
    "the",
    "inter",
    "national",
    "s",
    " ",
    "   ",
    "---",
    "=",
    "\n",
    "é",
    "\U00013000",
    "1",
]


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


def segment_in_chunks(codec, text, chunk_size):
    spans = [
        (start, min(start + chunk_size, len(text)))
        for start in range(0, len(text), chunk_size)
    ]
    states = viterbi_states([codec.transfer_matrix(text, *span) for span in spans])
    chunks = [
        codec.between(text, *span, *boundary_states)
        for span, *boundary_states in zip(spans, states, states[1:])
    ]
    return codec.segment(chunks).flatten().to_pylist()


@pytest.mark.parametrize("n_matrices", range(1, 8))
def test_viterbi_finds_max_weight_path(n_matrices):
    rng = np.random.default_rng(n_matrices)
    sizes = rng.integers(1, 4, n_matrices + 1)
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def compute_path_weight(path):
        return sum(matrix[step] for matrix, step in zip(matrices, zip(path, path[1:])))

    assert tuple(viterbi_states(matrices)) == max(
        product(*map(range, sizes)), key=compute_path_weight
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=15, max_size=90), st.integers(16, 70)
)
def test_chunked_encoding_matches_full_text_encoding(codec, library, fragments, size):
    text = "".join(fragments)
    assert segment_in_chunks(codec, library.normalize(text), size) == library.encode(
        text
    )


def test_unigram_model_uses_optimal_segmentation(model):
    processor = SentencePieceProcessor(model_proto=model + UNIGRAM_TYPE_OVERRIDE)
    text = "theinternationalisationofeverything" * 6
    actual = segment_in_chunks(
        PieceCodec(model + UNIGRAM_TYPE_OVERRIDE), processor.normalize(text), 16
    )
    assert (
        actual
        == processor.encode(text)
        != SentencePieceProcessor(model_proto=model).encode(text)
    )


def test_round_trips_edge_case_long_and_duplicate_rows(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 5000),
        "unbroken" * 500,
        " " * 333,
        "-" * 301,
    ]
    texts.append("日本\U00013000" * 90)
    rows = [
        *enumerate(texts),
        (3, "one"),
        (8, texts[8]),
        (None, texts[9]),
        (None, texts[10]),
    ]
    encoded_df = encode_documents(documents(spark, rows), model, chunk_chars=50)
    actual = (
        decode_documents(encoded_df, model)
        .select("doc_id", "token_ids", "text")
        .collect()
    )
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert encode_documents(documents(spark, []), model).count() == 0


def test_invalid_token_ids_decode_to_null(spark, model):
    rows = [
        (0, None, "old"),
        (1, [5, None], "old"),
        (2, [-1], ""),
        (3, [10**6], ""),
        (4, [], ""),
    ]
    encoded_df = create_local_table(
        spark, rows, "doc_id bigint, token_ids array<int>, text string"
    )
    actual = decode_documents(encoded_df, model).sort("doc_id").collect()
    assert [row.text for row in actual] == [None, None, None, None, ""]


def test_sample_token_ids_match_sentencepiece(spark, library):
    actual = encoded_documents(spark, get_sample_dir()).toArrow().sort_by("doc_id")
    texts = [
        text for _, text in sorted(read_sample_rows("documents", "doc_id", "text"))
    ]
    assert actual["token_ids"].to_pylist() == library.encode(texts)
    assert all(actual["round_trip"].to_pylist())
