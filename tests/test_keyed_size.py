"""Tests for the storage size of keyed tables."""

from pagetrawl.sources.files import estimate_size_in_bytes, overwrite_table
from pagetrawl.sources.keyed import write_keyed


def test_keyed_table_compresses_index_text_better_than_default(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id", "concat_ws(';', id, 1 / (id + 1), id % 97) AS line"
    )
    keyed_df = write_keyed(df, str(tmp_path / "keyed"), "id", 0)
    assert keyed_df.count() == 20_000
    assert estimate_size_in_bytes(keyed_df) < 0.7 * estimate_size_in_bytes(
        overwrite_table(df, str(tmp_path / "plain"))
    )
