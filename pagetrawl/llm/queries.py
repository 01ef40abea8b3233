"""Corpus queries over a directory of input tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from pagetrawl.llm import warc
from pagetrawl.llm.decontamination import find_contamination
from pagetrawl.llm.frames import null_to_empty, read_corpus_table
from pagetrawl.llm.near_duplicates import near_duplicate_classes
from pagetrawl.llm.pieces import encode_documents
from pagetrawl.llm.quality import evaluate_quality
from pagetrawl.llm.repeats import remove_repeats
from pagetrawl.llm.sharding import record_size, shard_documents
from pagetrawl.llm.style_tree import extract_main_text
from pagetrawl.llm.token_counts import count_tokens
from pagetrawl.llm.toxicity import ToxicityModel, train_toxicity
from pagetrawl.llm.vocabularies import read_model, read_word_pieces
from pagetrawl.sources.scratch import new_scratch_path

N_SHARDS = 16
N_FOLDS = 5


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` flags those excluded from training."""
    scores = fit_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "toxic_likelihood",
        "ordinary_likelihood",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and check whether it round-trips."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, read_model(), decode_again=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (xxhash64("text") == col("text_hash")).alias("round_trip"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, keeping the first per group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, shingle_words=3, min_percent=85)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens to budget a training run."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), read_word_pieces()
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each page's record."""
    chunks = warc.page_chunks(read_corpus_table(spark, data_dir, "pages"))
    archives = warc.write_archives(chunks, new_scratch_path(spark, "archives"))
    return warc.summarise_records(warc.read_archives(archives)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "n_chunks",
        "intact",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and hash each document's remaining bytes."""
    n_bytes = octet_length(null_to_empty("record.text")).cast("long")
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "record.doc_id",
        n_bytes.alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 16 shards of similar byte size and return each document's location."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return shard_documents(docs, new_scratch_path(spark, "shards"), N_SHARDS).select(
        "record.doc_id",
        record_size("record.text").alias("size"),
        crc32(null_to_empty("record.text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default quality rules; ``base_failed`` flags short or repetitive documents."""
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
