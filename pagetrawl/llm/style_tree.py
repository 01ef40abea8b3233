"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged so that branches at the same position become one node. A node
is important if it varies across pages in presentation (the entropy of its child sequences) and in
content (low entropy of each text block over the pages). Low-importance branches are treated as the
site template and removed from each page.

Variation alone cannot distinguish reader comments or rotating ads from an article, and single-page
hosts have no variation. A branch's markup role therefore restricts its importance to a range.

The merge is an aggregation by node and feature, so even a heavily skewed host is distributed across
all tasks, and no tree is ever held in memory.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pagetrawl.llm.batches import limit_batch_size
from pagetrawl.llm.frames import null_to_empty, materialize_lookup_table, store
from pagetrawl.llm.outline import (
    ARTICLE,
    DIGITS,
    FURNITURE,
    UNMARKED,
    Branch,
    fingerprint,
    extract_text_blocks,
)

# A branch is kept if its importance reaches both this fraction of the main branch's and the
# absolute minimum. This removes the template but preserves articles on sites of near-duplicates.
MIN_SHARE_OF_MAIN = 0.8
MIN_IMPORTANCE = 0.02
IMPORTANCE_RANGES = {FURNITURE: (0.0, 0.01), UNMARKED: (0.0, 1.0), ARTICLE: (0.8, 1.0)}
# A node's content weight decays by this factor for each additional style.
ATTENUATION = 0.9

_BATCH_BYTES = 2**20
_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_BRANCHES_SCHEMA = (
    "array<struct<node: bigint, path: bigint, parent_path: bigint, role: string, style: bigint, "
    "blocks: array<struct<feature: bigint, n_chars: bigint>>>>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    Blocks are joined with newlines in page order, with character references decoded and whitespace
    collapsed. Null or empty HTML yields an empty text. A page without a host is treated as its own
    site. Duplicate rows and identical pages count once in the tree, but each gets an output row,
    as do rows with a null id. The importance threshold is inclusive.
    """
    pages = _with_site(pages)
    outlines = _build_outlines(pages)
    nodes = _merge_outlines(outlines).select(
        "node", "importance", "novelty", "mean_chars"
    )
    page_scores = (
        outlines.select("page_key", explode("branches.node").alias("node"))
        .join(materialize_lookup_table(nodes, "48"), "node")
        .groupBy("page_key")
        .agg(collect_set(struct(*nodes.columns)).alias("verdicts"))
    )
    scored_pages = pages.join(
        materialize_lookup_table(page_scores, "48 + 48 * size(verdicts)"),
        "page_key",
        "left",
    )
    passthrough_ddl = pages.select("page_id", "url").schema.toDDL()
    texts = scored_pages.mapInArrow(
        _remove_boilerplate, f"{passthrough_ddl}, text string"
    )
    return texts.withColumn("n_chars", char_length("text").cast("long"))


def site_style_trees(pages: DataFrame) -> DataFrame:
    """Return each host's tree nodes that have text, with page count, entropies and importance."""
    return _merge_outlines(_build_outlines(_with_site(pages)))


def _with_site(pages: DataFrame) -> DataFrame:
    html = null_to_empty("html")
    host = nullif(F.lower(regexp_extract("url", _HOST, 1)), lit(""))
    site = coalesce(host, concat(lit("#"), xxhash64(html)))
    with_site = pages.select(
        "page_id", "url", html.cast("binary").alias("html"), site.alias("site")
    )
    return with_site.withColumn("page_key", xxhash64("site", "html"))


def _parse_html_batch(batch: pa.RecordBatch) -> Iterator[list[tuple[Branch, str]]]:
    for html, site in zip(batch["html"].to_pylist(), batch["site"].to_pylist()):
        yield extract_text_blocks(html.decode(errors="replace"), site)


def _summarise_branches(blocks: list[tuple[Branch, str]]) -> list[tuple]:
    """Return a page's branches with the fingerprints of their text blocks.

    Numbers, such as dates, are ignored unless they make up at least half of a block.
    """
    features: dict[Branch, dict[int, int]] = {}
    for branch, text in blocks:
        without_digits = DIGITS.sub("", text)
        feature = fingerprint(
            without_digits if 2 * len(without_digits) > len(text) else text
        )
        features.setdefault(branch, {})[feature] = len(text)
    return [
        (
            branch.node,
            branch.path,
            branch.parent and branch.parent.path,
            branch.role,
            fingerprint(",".join(branch.style)),
            list(branch_features.items()),
        )
        for branch, branch_features in features.items()
    ]


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return ``(page_key, site, branches)`` for each page, without its text."""
    branches_type = to_arrow_type(DataType.fromDDL(_BRANCHES_SCHEMA))

    def extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "html", _BATCH_BYTES):
            branches = pa.array(
                map(_summarise_branches, _parse_html_batch(batch)), branches_type
            )
            yield batch.select(["page_key", "site"]).append_column("branches", branches)

    schema = f"page_key bigint, site string, branches {_BRANCHES_SCHEMA}"
    return store(
        pages.select("page_key", "site", "html").mapInArrow(extract_outlines, schema)
    )[0]


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines into style trees, counting pages per feature (a style or a text block).

    A node's ``novelty`` is the fraction of its text that appears on only one page.
    """
    node_keys = ["node", "site", "path", "parent_path", "role"]
    style = struct(
        col("style").alias("feature"), lit(None).cast("long").alias("n_chars")
    )
    features = (
        outlines.select("site", "branches")
        .distinct()
        .select("site", inline("branches"))
        .select(*node_keys, inline(array_append("blocks", style)))
        .groupBy(*node_keys, "feature", isnull("n_chars").alias("is_style"))
        .agg(count("*").alias("n"), F.sum("n_chars").alias("n_chars"))
    )
    nodes = features.groupBy(*node_keys).agg(
        expr("sum(n) FILTER (WHERE is_style) AS n_pages"),
        expr("count_if(is_style) AS n_styles"),
        expr("sum(n * ln(n)) FILTER (WHERE is_style) AS style_mass"),
        expr("sum(n_chars * ln(n)) / sum(n_chars) AS block_entropy"),
        expr("sum(if(n = 1 AND NOT is_style, n_chars, 0)) / sum(n_chars) AS novelty"),
        expr("sum(n_chars) / sum(n) FILTER (WHERE is_style) AS mean_chars"),
    )
    entropies = {
        "presentation": "1 - style_mass / n_pages / ln(n_pages)",
        "content": "1 - block_entropy / ln(n_pages)",
    }
    content_weight = F.pow(lit(ATTENUATION), "n_styles")
    variation = (1 - content_weight) * col("presentation") + content_weight * col(
        "content"
    )
    importance = coalesce(
        *(
            when(col("role") == role, F.round(lower + (upper - lower) * variation, 9))
            for role, (lower, upper) in IMPORTANCE_RANGES.items()
        )
    )
    return (
        nodes.withColumns(
            {k: expr(f"if(n_pages = 1, 1, {sql})") for k, sql in entropies.items()}
        )
        .withColumn("importance", importance)
        .drop("style_mass", "block_entropy")
    )


def _remove_boilerplate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches, "html", _BATCH_BYTES):
        texts = map(_main_text, _parse_html_batch(batch), batch["verdicts"].to_pylist())
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _main_text(blocks: list[tuple[Branch, str]], verdicts: list[dict] | None) -> str:
    """Return the text of the important branches, given the node scores in ``verdicts``.

    The main branch is the most important candidate that is at least a tenth as long as the longest.

    Ads rotating through a large inventory vary almost as much as articles, but are rarely unique.
    An unmarked node is therefore also dropped if it is shorter on average than the main node and
    has less than half its novelty.
    """
    scores_by_node = {scores["node"]: scores for scores in verdicts or ()}
    importance = {
        branch: scores_by_node[branch.node]["importance"] for branch in dict(blocks)
    }
    candidates = [
        branch for branch in importance if importance[branch] >= MIN_IMPORTANCE
    ]
    if not candidates:
        return ""
    max_chars = max(branch.n_chars for branch in candidates)
    main_candidates = (
        branch for branch in candidates if 10 * branch.n_chars >= max_chars
    )
    main_branch = max(
        main_candidates, key=lambda branch: (importance[branch], branch.n_chars)
    )

    def is_rotating_ad(branch: Branch) -> bool:
        scores = scores_by_node[branch.node]
        main_scores = scores_by_node[main_branch.node]
        is_secondary = (
            branch.role == UNMARKED and scores["mean_chars"] < main_scores["mean_chars"]
        )
        return is_secondary and 2 * scores["novelty"] < main_scores["novelty"]

    threshold = MIN_SHARE_OF_MAIN * importance[main_branch]
    selected = {
        b for b in candidates if importance[b] >= threshold and not is_rotating_ad(b)
    }
    return "\n".join(text for branch, text in blocks if branch in selected)
