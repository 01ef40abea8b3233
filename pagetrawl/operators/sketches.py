"""Approximate corpus statistics using mergeable sketches whose size is independent of the data."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    posexplode_outer,
)

from pagetrawl.functions.text import extract_tokens
from pagetrawl.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Tracking this many terms keeps the frequent-items sketch's error below 0.011% of all tokens.
MAX_TRACKED_TERMS = 24_000
# Minimum estimated fraction of all tokens for a term to be reported, allowing for that error.
MIN_REPORTED_SHARE = 0.00095
# Frequent-items sketches are merged in two stages, so that no task has to read all of them.
SKETCHES_PER_MERGE = 500
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_vocabulary_sizes(pages: DataFrame) -> DataFrame:
    """Count pages, tokens and approximate distinct terms per ``dump_file`` and overall."""
    tokens = pages.select(
        coalesce("dump_file", lit("")).alias("dump_file"),
        posexplode_outer(extract_tokens("body")).alias("token_no", "token"),
    )
    file_stats = materialize(
        tokens.groupBy("dump_file").agg(
            expr("count_if(coalesce(token_no, 0) = 0) AS n_pages"),
            count("token").alias("n_tokens"),
            hll_sketch_agg(lower("token"), DISTINCT_PRECISION).alias("sketch"),
        )
    )
    overall_stats = file_stats.selectExpr(
        "'' AS dump_file",
        "coalesce(sum(n_pages), 0) AS n_pages",
        "coalesce(sum(n_tokens), 0) AS n_tokens",
        "hll_union_agg(sketch) AS sketch",
        "'all' AS scope",
    )
    return overall_stats.unionByName(
        file_stats.withColumn("scope", lit("file"))
    ).selectExpr(
        "scope",
        "dump_file",
        "n_pages",
        "n_tokens",
        "hll_sketch_estimate(sketch) AS approx_terms",
    )


def find_frequent_terms(pages: DataFrame) -> DataFrame:
    """Return every term that makes up at least 0.1% of all tokens, and none below 0.08%."""
    sketch = expr(
        f"approx_top_k_accumulate(lower(token), {MAX_TRACKED_TERMS}) AS sketch"
    )
    merge_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_TERMS})"
    top_k_sql = (
        f"approx_top_k_estimate({merge_sql}, {math.ceil(1.2 / MIN_REPORTED_SHARE)})"
    )
    return (
        pages.select(explode(extract_tokens("body")).alias("token"))
        .groupBy(expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}"))
        .agg(sketch, count("*").alias("n_tokens"))
        # Group by a constant: a global aggregate would try to merge even on empty input, and fail.
        .groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("top"), F.sum("n_tokens").alias("total_tokens"))
        .selectExpr("inline(top) AS (term, approx_occurrences)", "total_tokens")
        .filter(col("approx_occurrences") >= MIN_REPORTED_SHARE * col("total_tokens"))
    )


def estimate_quantiles(
    measures: Mapping[str, DataFrame], permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate quantiles, count and maximum for each named single-column DataFrame."""
    measure_dfs = [
        df.toDF("value").select(lit(name).alias("measure"), col("value").cast("bigint"))
        for name, df in measures.items()
    ]
    probabilities = [permille / 1000 for permille in permilles]
    profile = (
        reduce(DataFrame.unionByName, measure_dfs)
        .groupBy("measure")
        .agg(
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            count("*").alias("n_values"),
            F.max("value").alias("max_value"),
        )
    )
    quantile_pairs = arrays_zip(lit(list(permilles)), "quantiles")
    exploded_quantiles = inline(quantile_pairs).alias("permille", "approx_value")
    return profile.select("measure", exploded_quantiles, "n_values", "max_value")
