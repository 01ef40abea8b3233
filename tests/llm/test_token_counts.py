import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from pagetrawl.llm.__main__ import main
from pagetrawl.llm.batches import bytes_and_offsets
from pagetrawl.llm.token_counts import PieceAutomaton, count_tokens
from pagetrawl.llm.vocabularies import read_word_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_sample_dir,
    read_sample_rows,
)


def count_greedy_pieces(word, vocab):
    """Count word pieces by brute-force longest match; return 0 if tokenization fails."""
    text, start, count = f" {word}", 0, 0
    while start < len(text):
        ends = range(min(len(text), start + 17), start, -1)
        start = next((end for end in ends if text[start:end] in vocab), None)
        if start is None:
            return 0
        count += 1
    return count


def compute_expected_counts(doc_id, text, vocab):
    counts = [
        count_greedy_pieces(word, vocab)
        for word in re.findall(r"[^ \t-\r]+", text or "")
    ]
    return doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)


@settings(deadline=None)
@given(
    st.sets(st.from_regex(r" [abé]{0,4}|[abé]{1,4}", fullmatch=True), max_size=30),
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(vocab, words):
    for batch in (words, words * 130):
        actual = PieceAutomaton(vocab).count(
            *bytes_and_offsets(pa.array(batch, pa.string()))
        )
        assert actual.tolist() == [count_greedy_pieces(word, vocab) for word in batch]


def test_wordpiece_counts_match_tokenizers_library(spark, tmp_path):
    lines = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    (path := tmp_path / "vocab.txt").write_text("\n".join(lines))
    model = WordPiece({piece: n for n, piece in enumerate(lines)}, unk_token="[UNK]")
    words = ["abcdz", "abcd", "abcdx", "abcdy", "b", "abcdxb"]
    counts_df = count_tokens(
        documents(spark, enumerate(words)), read_word_pieces(str(path))
    )
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        len(model.tokenize(word)) for word in words
    ]


def test_counts_for_edge_case_long_and_duplicate_rows(spark):
    vocab = set(read_word_pieces())
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "unbroken" * 20_000]),
        (3, "one"),
        (None, "no id"),
    ]
    actual = count_tokens(documents(spark, rows), vocab).collect()
    assert sort_rows(actual) == sort_rows(
        compute_expected_counts(*row, vocab) for row in rows
    )
    assert count_tokens(documents(spark, []), vocab).count() == 0


def test_cli_sample_counts_match_reference(spark, tmp_path):
    vocab = set(read_word_pieces())
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    main(["word_piece_counts", get_sample_dir("sf0.001"), f"{tmp_path}/counts"])
    actual = spark.read.parquet(f"{tmp_path}/counts").collect()
    assert sort_rows(actual) == sort_rows(
        compute_expected_counts(*row, vocab) for row in rows
    )
