from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from pagetrawl.llm.vocabularies import read_model
from pagetrawl.sources.tables import create_local_table
from tests.llm.corpus import sort_rows, random_text, add_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, texts, toxic_ids, benchmark_items):
    rows = [(doc_id, text, None, "made up", len(text or "")) for doc_id, text in texts]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in texts]
    add_conflicting_columns(
        create_local_table(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_local_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_local_table(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {n: random_text(n, 100) for n in range(120)} | {120: None, 121: ""}
    # "grobnak" is a synthetic toxic term.
    toxic = {
        n: f"you grobnak {random_text(n, 40)} you grobnak" for n in range(200, 220)
    }
    near_duplicates = {300: clean[1], 301: f"{clean[2]} and more"}
    passage = random_text(400, 60)
    benchmark_item = random_text(401, 20)
    overlapping = {
        400: f"{random_text(402, 90)} [{passage}]",
        401: f"{random_text(403, 90)} ({passage})",
    }
    contaminated = {500: f"{random_text(404, 90)} {benchmark_item}"}
    rows = [
        *(
            clean
            | toxic
            | near_duplicates
            | overlapping
            | {402: passage}
            | contaminated
        ).items(),
        (None, "no id"),
    ]
    write_tables(spark, tmp_path, [*rows, rows[5]], toxic, [benchmark_item])

    def exclude_ids(rows, ids):
        return [row for row in rows if row[0] not in ids]

    deduplicated = exclude_ids(rows, toxic | near_duplicates)
    repeats_removed = [
        *exclude_ids(deduplicated, (401, 402)),
        (401, f"{random_text(403, 90)} ()"),
    ]
    expected_by_stage = [
        [*exclude_ids(rows, toxic), rows[5]],
        deduplicated,
        repeats_removed,
        exclude_ids(repeats_removed, contaminated),
    ]
    docs_df = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        actual = docs_df.select("doc_id", "text", "n_chars").collect()
        assert sort_rows(actual) == sort_rows(
            (*row, len(row[1] or "")) for row in expected
        ), name

    reference_tokenizer = SentencePieceProcessor(model_proto=read_model())
    encoded_df = corpus_pipeline.encode(spark, docs_df, str(tmp_path)).select(
        "doc_id", "token_ids"
    )
    assert dict(encoded_df.collect()) == {
        doc_id: reference_tokenizer.encode(text or "") for doc_id, text in expected
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], (), [])
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "token_ids"]
        and encoded_df.isEmpty()
    )
