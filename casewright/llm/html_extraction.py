"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of all pages on a host are merged into one tree, in which boilerplate has low
entropy: nodes whose children always have the same layout, and text whose phrases recur across
pages. These branches are removed from each page, as are individual blocks made up of the site's
template phrases. Names in the markup serve only as a prior for cases entropy cannot detect: ads and
user comments that differ on every page, and boilerplate on sites with few pages.

The merged tree is a table with one row per node, built by aggregation, so a host is never collected
into a single task. Pages with the same nodes share a layout, and each layout is scored once.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    ln,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from casewright.llm.batches import map_texts, build_struct_array
from casewright.llm.branches import SiteNode, score_nodes
from casewright.llm.columns import temp_column_name
from casewright.llm.dom import Page, hash_to_long
from casewright.llm.url_filter import extract_host
from casewright.operators.grouping import aggregate_by
from casewright.operators.joins import join_dimension, salted_join
from casewright.operators.sizing import repartition_for_parallelism
from casewright.sources.folders import ScratchDir

_PHRASE_END_PATTERN = re.compile(r"[.!?:;|·•–—] ")
_NUMBER_PATTERN = re.compile("[0-9]+")
_LONG, _INT = pa.int64(), pa.int32()
_NODE_FIELDS = {
    "id": _LONG,
    **dict.fromkeys(("parent", "role", "suspicion", "prose_until"), _INT),
}
_COUNT_FIELDS = ("chars", "link_chars", "blocks", "phrase_chars")
_PARSED_PAGE_SCHEMA = pa.struct(
    {
        "layout": _LONG,
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "uses": pa.list_(
            pa.struct(
                {"id": _LONG, "style": _LONG, **dict.fromkeys(_COUNT_FIELDS, _INT)}
            )
        ),
        "phrases": pa.list_(pa.struct({"id": _LONG, "phrase": _LONG, "size": _INT})),
        "blocks": pa.list_(
            pa.struct({"node": _INT, "heading": pa.bool_(), "text": pa.string()})
        ),
    }
)
_SCORED_LAYOUT_SCHEMA = pa.struct(
    {
        "importance": pa.list_(pa.float64()),
        "template": pa.list_(
            pa.struct({"node": _INT, "phrase": _LONG, "entropy": pa.float64()})
        ),
    }
)
# Shorter blocks are labels or words that pages share by chance, so are not dropped individually.
_MIN_SCORED_CHARS = 12


def _hash_phrases(text: str) -> Iterator[tuple[int, int]]:
    """Yield each phrase's hash and size. Numbers are normalized in phrases that contain letters."""
    for phrase in _PHRASE_END_PATTERN.split(text):
        phrase = (
            _NUMBER_PATTERN.sub("0", phrase)
            if any(map(str.isalpha, phrase))
            else phrase
        )
        yield hash_to_long(phrase), len(phrase) + 1


def _extract_page_features(page: Page) -> tuple:
    char_counts = [0] * len(page.nodes)
    block_counts = [0] * len(page.nodes)
    phrases = defaultdict(dict)
    for node, text in page.blocks:
        char_counts[node], block_counts[node] = (
            char_counts[node] + len(text),
            block_counts[node] + 1,
        )
        phrases[node].update(_hash_phrases(text))
    nodes = [(n.id, n.parent, n.role, n.suspicion, n.prose_until) for n in page.nodes]
    node_stats = [
        (
            n.id,
            hash_to_long(repr(n.style)),
            char_counts[i],
            n.link_chars,
            block_counts[i],
            sum(phrases[i].values()),
        )
        for i, n in enumerate(page.nodes)
    ]
    phrase_rows = [
        (page.nodes[i].id, *phrase)
        for i, sizes in phrases.items()
        for phrase in sizes.items()
    ]
    block_rows = [
        (node, page.nodes[node].is_heading, text) for node, text in page.blocks
    ]
    return hash_to_long(repr(nodes)), nodes, node_stats, phrase_rows, block_rows


def _parse(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
    """Parse a batch of pages into features. A page without a host is treated as its own site."""
    rows = zip(htmls.to_pylist(), hosts.to_pylist())
    pages = (Page(host or html, html) for html, host in rows)
    return build_struct_array(
        _PARSED_PAGE_SCHEMA, *zip(*map(_extract_page_features, pages))
    )


def _aggregate_style_tree(
    parsed_df: DataFrame, min_pages: int, scratch: ScratchDir
) -> DataFrame:
    """Aggregate the ``SiteNode`` statistics into one row per ``site`` and node ``id``.

    ``template`` lists the phrases found on more than half of the node's pages, each with its
    entropy. This bounds its size to twice the phrase count of an average page.
    """

    def normalize_entropy(entropy: Column) -> Column:
        return F.round(coalesce(try_divide(entropy, ln("pages")), lit(0.0)), 9)

    styles_df = (
        parsed_df.select(col("nodes")[0]["id"].alias("site"), inline("uses"))
        .groupBy("site", "id", "style")
        .agg(
            count("*").alias("n"), *(F.sum(name).alias(name) for name in _COUNT_FIELDS)
        )
    )
    nodes_df = styles_df.groupBy("site", "id").agg(
        F.sum("n").alias("pages"),
        count("*").alias("styles"),
        expr("ln(sum(n)) - sum(n * ln(n)) / sum(n)").alias("style_entropy"),
        *((F.sum(name) / F.sum("n")).alias(name) for name in _COUNT_FIELDS),
    )
    nodes_df = scratch.hold(nodes_df)
    phrases_df = parsed_df.select(inline("phrases"))
    repeated_df = aggregate_by(
        phrases_df, ["id", "phrase"], n="count(*)", weight="sum(size)"
    ).where("n > 1")
    page_counts_df = nodes_df.select("id", "pages")
    in_template = (2 * col("n") > col("pages")) & (col("n") >= min_pages)
    template_entry = struct("phrase", normalize_entropy(ln("n")).alias("entropy"))
    phrase_stats_df = (
        join_dimension(
            repeated_df, page_counts_df, "id", salt_by=["phrase"], history=phrases_df
        )
        .groupBy("id")
        .agg(
            expr("sum(weight * ln(n))").alias("weighted"),
            collect_list(when(in_template, template_entry)).alias("template"),
        )
    )
    tree_df = nodes_df.join(phrase_stats_df, "id", "left").withColumns(
        {
            "presentation": normalize_entropy(col("style_entropy")),
            "content": 1
            - normalize_entropy(expr("try_divide(weighted, phrase_chars * pages)")),
        }
    )
    return scratch.hold_instead_of_shuffles(tree_df)


def _score_layouts(
    parsed_df: DataFrame, tree_df: DataFrame, threshold: float, min_pages: int
) -> DataFrame:
    """Return each ``layout`` with node ``importance`` and the ``template`` of retained nodes."""
    avg_content_sql = (
        "round(try_divide(sum(content * chars * pages), sum(chars * pages)), 9)"
    )
    sites_df = aggregate_by(
        tree_df, ["site"], typical=f"coalesce({avg_content_sql}, 1)"
    )
    nodes_df = parsed_df.select("layout", posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    node_struct = struct("pos", struct(*SiteNode._fields).alias("node"), "template")
    layouts_df = join_dimension(
        nodes_df.distinct(), tree_df, "id", salt_by=["layout"], history=nodes_df
    )
    layouts_df = layouts_df.groupBy("site", "layout").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )

    def score_layout(node_rows: list[dict], avg_content: float) -> tuple[list, list]:
        nodes = [SiteNode(**row["node"]) for row in node_rows]
        if avg_content < threshold:
            nodes = [node.on_a_mirror(avg_content) for node in nodes]
        scores = score_nodes(nodes, threshold, min_pages)
        template = [
            (row["pos"], entry["phrase"], entry["entropy"])
            for row, score in zip(node_rows, scores)
            if score.importance >= threshold and score.judges_blocks
            for entry in row["template"] or ()
        ]
        return [score.importance for score in scores], template

    def score_batch(nodes: pa.Array, avg_content: pa.Array) -> pa.Array:
        return pa.array(
            list(map(score_layout, nodes.to_pylist(), avg_content.to_pylist())),
            _SCORED_LAYOUT_SCHEMA,
        )

    layout_scores = arrow_udf(score_batch, from_arrow_type(_SCORED_LAYOUT_SCHEMA))(
        "nodes", "typical"
    )
    layouts_df = salted_join(
        layouts_df, sites_df, "site", salt_by=["layout"], history=tree_df
    )
    return layouts_df.select("layout", layout_scores)


def _flag_template_blocks(
    blocks: list[dict], template: list[dict], threshold: float
) -> list[bool]:
    """Flag the blocks whose importance is too low relative to the page's highest-scoring block.

    The cutoff is relative so that a page duplicated across most of a site keeps its text. A heading
    is always kept if the block after it is kept.
    """
    entropy = {(entry["node"], entry["phrase"]): entry["entropy"] for entry in template}

    def score_block(block: dict) -> float:
        hashes, sizes = zip(*_hash_phrases(block["text"]))
        return 1 - fmean(
            [entropy.get((block["node"], phrase_hash), 0) for phrase_hash in hashes],
            sizes,
        )

    scores = list(map(score_block, blocks))
    cutoff = threshold * max(scores, default=0)
    drop_flags = [True]
    for block, score in zip(reversed(blocks), reversed(scores)):
        can_drop = (
            drop_flags[-1]
            if block["heading"]
            else len(block["text"]) >= _MIN_SCORED_CHARS
        )
        drop_flags.append(can_drop and score < cutoff)
    return drop_flags[:0:-1]


def _build_main_text_column(blocks: Column, scores: Column, threshold: float) -> Column:
    """Join the retained blocks. Only pages that may contain template phrases are sent to Python."""

    def flag_batch(pages: pa.Array) -> pa.Array:
        page_flags = (
            p and _flag_template_blocks(**p, threshold=threshold)
            for p in pages.to_pylist()
        )
        return pa.array(page_flags, pa.list_(pa.bool_()))

    main_blocks = F.filter(
        blocks, lambda block: get(scores["importance"], block["node"]) >= threshold
    )
    page = struct(main_blocks.alias("blocks"), scores["template"].alias("template"))
    nullable_flags = arrow_udf(flag_batch, "array<boolean>")(
        when(size(scores["template"]) > 0, page)
    )
    drop_flags = coalesce(nullable_flags, array())
    texts = zip_with(
        main_blocks["text"],
        drop_flags,
        lambda text, drop: when(~drop.eqNullSafe(True), text),
    )
    return array_join(texts, "\n\n")


def build_style_tree(
    pages: DataFrame,
    min_pages: int = 3,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each host's merged tree for inspection, one row per node with importance scores."""
    scratch = ScratchDir(pages.sparkSession)
    page = map_texts(
        _parse, _PARSED_PAGE_SCHEMA, html_column, extract_host(url_column)
    ).alias("page")
    parsed_df = scratch.hold(repartition_for_parallelism(pages).select(page)).select(
        "page.*"
    )
    tree_df = _aggregate_style_tree(parsed_df, min_pages, scratch)
    return tree_df.select("site", "id", "pages", "styles", "presentation", "content")


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.4,
    min_pages: int = 3,
    url_column: str = "url",
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Replace each page's HTML with its main text blocks, in order and separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. All rows and other
    columns are preserved, and ``output_column`` is overwritten if it exists. Null or empty HTML
    yields an empty string. A page whose URL is null or has no host is scored independently.
    Duplicate rows count as additional pages, but a site consisting only of duplicates keeps its
    text. If several branches tie for the main text, all are kept.

    Args:
        threshold: The importance, from 0 to 1, below which a branch or block is dropped as noise.
        min_pages: Nodes and phrases seen on fewer pages than this are assumed to be important.
    """
    scratch, page_col, layout_col, scores_col = ScratchDir(pages.sparkSession), *(
        temp_column_name() for _ in range(3)
    )
    parsed_page = map_texts(
        _parse, _PARSED_PAGE_SCHEMA, html_column, extract_host(url_column)
    )
    df = scratch.hold(
        repartition_for_parallelism(pages)
        .withColumn(page_col, parsed_page)
        .drop(html_column)
    )
    parsed_df = df.select(f"{page_col}.*")
    layouts_df = _score_layouts(
        parsed_df,
        _aggregate_style_tree(parsed_df, min_pages, scratch),
        threshold,
        min_pages,
    )
    layouts_df = scratch.hold(layouts_df.toDF(layout_col, scores_col))
    df = join_dimension(
        df.withColumn(layout_col, col(page_col)["layout"]), layouts_df, layout_col
    )
    main_text = _build_main_text_column(
        col(page_col)["blocks"], col(scores_col), threshold
    )
    return df.withColumn(output_column, main_text).drop(
        page_col, layout_col, scores_col
    )
