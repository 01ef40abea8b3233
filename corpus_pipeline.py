"""Training data pipeline: toxicity filtering, deduplication, decontamination and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of
their names. Long texts are evaluated without truncation. Rows with a null or empty text or a null
id pass through any stage that cannot evaluate them. Duplicate rows are kept or dropped together
unless a stage documents otherwise, ties are broken by the smaller id, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, when

from pagetrawl.llm.decontamination import find_contamination
from pagetrawl.llm.frames import (
    broadcast_if_small,
    read_corpus_table,
    materialize_lookup_table,
    store,
)
from pagetrawl.llm.near_duplicates import near_duplicate_classes
from pagetrawl.llm.pieces import encode_documents
from pagetrawl.llm.queries import fit_toxicity_model
from pagetrawl.llm.repeats import remove_repeats
from pagetrawl.llm.vocabularies import read_model
from pagetrawl.sources.files import repartition_small_input


def _exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled corpus and drop documents that score 0.5 or more."""
    return fit_toxicity_model(spark, sf_dir).without_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Near-duplicates share at least 80% of their five-word shingles. Duplicate rows are reduced to
    a single copy.
    """
    row_counts = (
        near_duplicate_classes(repartition_small_input(docs, "doc_id"))
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates, metrics = store(
        row_counts.filter("NOT kept OR count > 1"), n_repeated="count_if(kept)"
    )
    unique_docs = _exclude_documents(
        docs, broadcast_if_small(duplicates.select("doc_id"), 32 * metrics["n_rows"])
    )
    if not metrics["n_repeated"]:
        return unique_docs
    repeated_docs = docs.join(duplicates.filter("kept"), "doc_id", "left_semi")
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"]))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence.

    ``n_chars`` is recomputed for modified texts. Documents reduced to whitespace are dropped.
    """
    is_modified = size("spans") > 0
    record = col("record").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = char_length("kept_text").cast(docs.schema["n_chars"].dataType)
        record = record.withField(
            "n_chars", when(is_modified, n_chars).otherwise(record["n_chars"])
        )
    cleaned = remove_repeats(repartition_small_input(docs, "doc_id"))
    remaining_docs = cleaned.filter(~is_modified | col("kept_text").rlike(r"\S"))
    return remaining_docs.select(record.alias("record")).select("record.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a shorter item in full."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    contamination = find_contamination(
        repartition_small_input(docs, "doc_id"), benchmark
    )
    return _exclude_documents(
        docs,
        materialize_lookup_table(contamination.filter("contaminated").select("doc_id")),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the SentencePiece ``token_ids`` for each document."""
    encoded = encode_documents(repartition_small_input(docs, "doc_id"), read_model())
    return encoded.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = store(stage(spark, docs, sf_dir))
    return docs
