"""Tests for the size of the Arrow batches sent to Python workers when reading a dump."""

import pyarrow as pa

from pagetrawl.sources.tables import read_dump


def test_arrow_batch_size_is_bounded_for_large_records(spark, tmp_path):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes]})

    path = str(tmp_path / "dump.parquet")
    records_df = spark.range(200).selectExpr(
        "id AS doc_id", "repeat('ab ', 40000) AS page_xml"
    )
    records_df.write.parquet(path)
    dump_df = read_dump(spark.newSession(), path).coalesce(1)
    batch_sizes = [
        n_bytes
        for (n_bytes,) in dump_df.mapInArrow(
            measure_batches, "n_bytes bigint"
        ).collect()
    ]
    assert sum(batch_sizes) >= 200 * 120_000 and max(batch_sizes) < 4 * 2**20
