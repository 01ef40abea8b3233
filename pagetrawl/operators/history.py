"""A versioned index for point-in-time search of the wiki."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, lit, row_number

from pagetrawl.operators.edits import dump_versions
from pagetrawl.operators.grouping import first_row_per_group, with_prefix_sum
from pagetrawl.operators.tokens import repartition_documents, extract_postings
from pagetrawl.sources.scratch import materialize

# Number of consecutive versions co-located in one task so their count deltas can cancel out.
_VERSIONS_PER_GROUP = 32


def build_term_history(pages: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the periods in which a term's count in a page is constant, numbered chronologically.

    ``valid_from`` is null for a period that dates from the dump, and ``valid_to`` is null for one
    that is still current. Postings of unedited pages are not shuffled.
    """
    edited_ids = materialize(edits.select("doc_id").distinct())
    unedited = extract_postings(
        repartition_documents(pages.join(edited_ids, "doc_id", "left_anti"))
    )
    deduped_edits = first_row_per_group(
        edits, ["doc_id", "edited_at"], [desc("edit_id")]
    )
    originals = dump_versions(pages.join(edited_ids, "doc_id", "left_semi"))
    versions = [
        df.select("doc_id", "edited_at", "body") for df in (originals, deduped_edits)
    ]
    return _compute_validity_periods(
        materialize(DataFrame.union(*versions))
    ).unionByName(
        unedited.selectExpr("term", "doc_id", "1 AS period_no", "occurrences"),
        allowMissingColumns=True,
    )


def _compute_validity_periods(versions: DataFrame) -> DataFrame:
    """Compute validity periods from a running sum of term count deltas.

    A version's counts are added when it takes effect and subtracted when it is superseded. Most
    deltas cancel out before the sort, and partitioning by term splits up heavily edited pages.
    """
    numbered = with_prefix_sum(versions, ["doc_id", "edited_at"], lit(1), "version_no")
    successors = numbered.selectExpr(
        "doc_id", "version_no - 1 AS version_no", "edited_at AS until"
    )
    intervals = materialize(
        numbered.drop("body").join(successors, ["version_no", "doc_id"], "left")
    )
    documents = numbered.selectExpr("version_no AS doc_id", "body")
    deltas = (
        extract_postings(
            repartition_documents(documents, expr(f"doc_id DIV {_VERSIONS_PER_GROUP}"))
        )
        .withColumnRenamed("doc_id", "version_no")
        .join(intervals, "version_no")
        .selectExpr("*", "stack(2, edited_at, 1, until, -1) AS (valid_from, sign)")
        .filter("sign = 1 OR valid_from IS NOT NULL")
        .groupBy("term", "doc_id", "valid_from")
        .agg(expr("sum(sign * occurrences) AS change"))
        .filter("change != 0")
    )
    history_window = Window.partitionBy("term", "doc_id").orderBy("valid_from")
    return (
        deltas.withColumn("occurrences", F.sum("change").over(history_window))
        .withColumn("valid_to", lead("valid_from").over(history_window))
        .filter("occurrences > 0")
        .withColumn("period_no", row_number().over(history_window))
        .select("term", "doc_id", "period_no", "occurrences", "valid_from", "valid_to")
    )


def get_postings_as_of(periods: DataFrame, timestamp: Column) -> DataFrame:
    """Return the ``(term, doc_id, occurrences)`` postings valid at ``timestamp``."""
    is_outside = (timestamp < col("valid_from")) | (timestamp >= col("valid_to"))
    return periods.filter(~is_outside.eqNullSafe(True)).select(
        "term", "doc_id", "occurrences"
    )
