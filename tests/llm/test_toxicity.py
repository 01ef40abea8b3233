import numpy as np
import pyarrow as pa
import pytest

from pagetrawl.llm.kneser_ney import VOCABULARY_SIZE, extract_bigrams
from pagetrawl.llm.queries import toxicity_scores
from pagetrawl.llm.toxicity import train_toxicity
from pagetrawl.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    get_sample_dir,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic phrases: a toxic word, a toxic bigram of benign words, and those words used separately.
TOXIC_PHRASES = ["you grobnak", "mud face"]
NON_TOXIC_PHRASE = "face the mud"


def example(seed, phrase):
    return f"{random_text(seed, 20, 200)} {phrase} {random_text(seed + 5000, 20, 200)}"


def train(spark, rows, **kwargs):
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    labels_df = create_local_table(
        spark, [(n, label) for n, (_, label) in enumerate(rows)], LABELS_SCHEMA
    )
    return train_toxicity(docs_df, labels_df, **kwargs)


def score_texts(spark, model, texts):
    return model.score(documents(spark, enumerate(texts))).sort("doc_id").collect()


def make_labelled_rows():
    rows = [(example(n, TOXIC_PHRASES[n % 2]), 1) for n in range(60)]
    rows += [(example(n, NON_TOXIC_PHRASE), 0) for n in range(60, 300)]
    rows += [(example(0, TOXIC_PHRASES[0]), 1)] * 500 + [
        (NON_TOXIC_PHRASE, None),
        (NON_TOXIC_PHRASE, 7),
    ]
    return rows + [(text, 0) for text in EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, make_labelled_rows())


def test_both_models_are_probability_distributions(model):
    _, bigrams = extract_bigrams(pa.array(["mud face you grobnak unseen w1"]))
    for context in bigrams // VOCABULARY_SIZE:
        probs = model.models.probabilities(
            context * VOCABULARY_SIZE + np.arange(VOCABULARY_SIZE)
        )
        assert probs.min() > 0
        assert probs.sum(0, dtype=float) == pytest.approx([1, 1], abs=1e-4)


def test_detects_toxic_words_variants_and_phrases(spark, model):
    phrases = [
        *TOXIC_PHRASES,
        "you GROBNAKS!",
        NON_TOXIC_PHRASE,
        "words never seen before",
    ]
    predictions = score_texts(
        spark, model, [example(999, phrase) for phrase in phrases]
    )
    assert [row.predicted for row in predictions] == [1, 1, 1, 0, 0]


@pytest.mark.parametrize("n_texts", [2000, 200_000])
def test_learns_rare_phrase_regardless_of_corpus_size(spark, n_texts):
    # Synthetic data: every 20th text is labelled toxic, and three of those contain a toxic phrase.
    text_expr = f"concat(if(id IN (0, 20, 40), '{TOXIC_PHRASES[0]}', 'plain words'), ' ', id) AS text"
    labelled_df = spark.range(n_texts).selectExpr(
        "id AS doc_id", text_expr, "int(id % 20 = 0) AS toxic"
    )
    models = train_toxicity(labelled_df.drop("toxic"), labelled_df.drop("text")).models
    _, bigrams = extract_bigrams(pa.array([TOXIC_PHRASES[0]]))
    assert np.isin(bigrams, models.bigrams).all()


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    long_text = random_text(1, 300_000, 200)
    predictions = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, long_text, long_text + " you grobnak" * 15_000]
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert [row.score for row in predictions[:3]] == [model.toxic_share] * 3
    assert [row.predicted for row in predictions] == [0] * (len(predictions) - 1) + [1]
    duplicate_predictions = model.score(
        documents(spark, [(1, "one"), (1, "one"), (None, "one")])
    ).collect()
    assert [row.score for row in duplicate_predictions] == [predictions[3].score] * 3
    assert score_texts(spark, model, []) == []


def test_filter_evaluates_each_text_once_without_shuffle(spark, model, capsys):
    rows = [
        (1, example(999, TOXIC_PHRASES[0])),
        (2, example(999, NON_TOXIC_PHRASE)),
        (None, None),
    ]
    filtered_df = model.without_toxic(
        create_local_table(spark, rows, "doc_id bigint, text string")
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("evaluate(") == 1 and "Exchange" not in plan
    assert list(map(tuple, filtered_df.collect())) == rows[1:]


def test_joined_bigram_scores_match_in_memory_scores(spark, model):
    join_model = train(
        spark, make_labelled_rows(), max_carried=len(model.models.bigrams) - 1
    )
    assert model.further_bigrams is None
    assert 0 < len(join_model.models.bigrams) < len(model.models.bigrams)

    texts = [
        example(999, phrase)
        for phrase in (*TOXIC_PHRASES, NON_TOXIC_PHRASE, "mud face " * 9)
    ] * 2
    texts += EDGE_CASE_TEXTS
    expected = score_texts(spark, model, texts)
    assert np.array(score_texts(spark, join_model, texts)) == pytest.approx(
        np.array(expected), abs=1e-4
    )
    docs_df = documents(spark, enumerate(texts))
    filtered_df = join_model.without_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    non_toxic_ids = [row.doc_id for row in expected if not row.predicted]
    assert sorted(row.doc_id for row in filtered_df.collect()) == non_toxic_ids


@pytest.mark.parametrize("rows", [[], [("one", 0), ("two", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    predictions = score_texts(
        spark, train(spark, rows), [None, "one", TOXIC_PHRASES[0]]
    )
    assert [row.predicted for row in predictions] == [0, 0, 0]


def test_held_out_recall_and_precision(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    held_out = (
        toxicity_scores(spark, get_sample_dir("sf0.1")).filter("held_out").collect()
    )
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in held_out if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))
    assert true_positives >= 0.95 * (true_positives + pairs.count((1, 0))) > 0
