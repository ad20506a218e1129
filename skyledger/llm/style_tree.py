"""Main text extraction from web pages using site style trees (Yi, Liu and Li 2003).

The pages of a host are merged into one tree: elements with the same path of tags and classes become one node.
Entropy separates template nodes, whose style and text are similar across pages, from content nodes, which vary.

The tree is built by aggregation as a table with one row per node, so even a host with a billion pages creates no
oversized group. Each page is then joined with only the nodes in its layout, and low-importance subtrees are pruned.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import fields
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.branches import extract_main_blocks
from skyledger.llm.furniture import find_boilerplate
from skyledger.llm.html_tree import Role, parse_page
from skyledger.llm.page import NodeImportance, Page
from skyledger.llm.runtime import configure_workers
from skyledger.llm.urls import url_host
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise

# Nodes on fewer pages than this carry no site-level signal and are treated as unique.
MIN_PAGES = 2

_PAGE_COLUMNS = [column.name for column in fields(Page)]
_BLOCKS_TYPE = pa.list_(pa.struct({"text": pa.int64(), "size": pa.int32()}))
_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "style": pa.int64(),
        "total": pa.int32(),
        "blocks": _BLOCKS_TYPE,
    }
)
_PARSED_PAGE_TYPE = pa.struct(
    {
        "parents": pa.list_(pa.int32()),
        "roles": pa.list_(pa.int8()),
        "nodes": pa.list_(pa.int64()),
        "texts": pa.list_(pa.string()),
        "owners": pa.list_(pa.int32()),
        "linked": pa.list_(pa.int32()),
        "outline": pa.list_(_NODE_TYPE),
        "wording": pa.int64(),
    }
)


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the id, URL, main ``text`` and its length in code points (``n_chars``) for each row of ``pages``.

    The text consists of the article's blocks in document order, joined by newlines, with character references
    decoded and whitespace collapsed. It is empty for null HTML and boilerplate-only pages. If a page has no host or
    is its host's only page, extraction relies on markup alone. Duplicate rows are preserved; duplicate pages count
    once in the site style tree, so their text is not mistaken for a template. Other columns are ignored.
    """
    parsed = materialise(parse_pages(pages, id_col, url_col, html_col), "parsed_pages")
    node_stats = F.collect_list(F.struct("node", *NodeImportance._fields)).alias("site")
    layout_stats = get_layout_nodes(parsed).groupBy("layout").agg(node_stats)
    joined = join_lookup(
        parsed,
        materialise(layout_stats, "layout_importance"),
        ["layout"],
        "left",
        spread_by="id",
    )

    @F.arrow_udf("string")
    def extract_text(trees: pa.Array, sites: pa.Array) -> pa.Array:
        texts = []
        for tree, site in zip(trees, sites):
            importance_by_node = {
                node.pop("node"): NodeImportance(**node) for node in site.as_py() or ()
            }
            texts.append(
                "\n".join(extract_main_blocks(Page(**tree.as_py()), importance_by_node))
            )
        return pa.array(texts, pa.string())

    extracted = joined.select(
        "id", "url", extract_text(F.struct(*_PAGE_COLUMNS), "site").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long")).toDF(
        id_col, url_col, "text", "n_chars"
    )


def parse_pages(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Parse each page into its ``id``, ``url``, tree and ``outline`` (its distinct nodes and their styles).

    Each node also lists the hashes and sizes of its distinct text ``blocks``, and their ``total`` size. Pages on the
    same host share a ``layout`` hash if they have the same nodes, and a ``wording`` hash if they have the same
    non-boilerplate text. ``layout`` is null for pages without a host.
    """
    configure_workers(pages.sparkSession)

    @F.arrow_udf(from_arrow_type(_PARSED_PAGE_TYPE))
    def parse(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _merged(host.as_py(), html.as_py() or b"")
                for host, html in zip(hosts, htmls)
            ],
            _PARSED_PAGE_TYPE,
        )

    df = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
    )
    df = df.withColumn(
        "page", parse(url_host("url").cast("binary"), F.col("html").cast("binary"))
    )
    layout = F.when(url_host("url") != "", F.xxhash64("page.outline.node"))
    return df.select("id", "url", layout.alias("layout"), "page.*")


def build_site_style_trees(parsed: DataFrame) -> DataFrame:
    """Build all hosts' style trees: per ``node``, its ``pages``, ``styles``, mean ``characters`` and importances.

    ``presentation`` is the base-m entropy of the node's styles, where m is its page count. ``content`` is 1 minus
    the length-weighted mean entropy of its text blocks, where a block on k pages has entropy log k. This logarithm
    uses base m + 1, so that a few coincidentally matching pages are not mistaken for a template. The mean with all
    pages weighted equally is used instead if it is lower, so that long near-duplicates cannot dominate.
    """
    outlines = parsed.select(F.inline("outline"))
    style_counts = outlines.groupBy("node", "style").agg(F.count("*").alias("k"))
    page_count = F.sum("k")
    nodes = style_counts.groupBy("node").agg(
        page_count.alias("pages"),
        F.count("*").alias("styles"),
        (
            1
            - F.try_divide(
                F.sum(F.col("k") * F.log("k")) / page_count, F.log(page_count)
            )
        ).alias("presentation"),
    )

    blocks = outlines.select("node", "total", F.inline("blocks"))
    block_stats = blocks.groupBy("node", "text", "size").agg(
        F.count("*").alias("k"),
        F.sum(F.col("size") / F.col("total")).alias("page_shares"),
    )
    total_length = F.col("k") * F.col("size")
    weighted_means = (
        F.sum(weight * F.log("k")) / F.sum(weight)
        for weight in (total_length, F.col("page_shares"))
    )
    entropies = block_stats.groupBy("node").agg(
        F.least(*weighted_means).alias("entropy"),
        F.sum(total_length).alias("characters"),
    )
    # Round so that floating-point summation order cannot change the extraction result.
    metrics = {
        "presentation": F.round("presentation", 6),
        "content": F.round(1 - F.zeroifnull("entropy") / F.log(F.col("pages") + 1), 6),
        "characters": F.zeroifnull("characters") / F.col("pages"),
    }
    shared_nodes = nodes.where(F.col("pages") >= MIN_PAGES)
    return (
        shared_nodes.join(entropies, "node", "left")
        .withColumns(metrics)
        .drop("entropy")
    )


def get_layout_nodes(parsed: DataFrame) -> DataFrame:
    """Return the nodes of each ``layout`` that appear in the site style tree, with their statistics.

    A host's top-level nodes appear in all its layouts, potentially one per page, so these join keys are salted.
    """
    pages_with_host = parsed.where(F.col("layout").isNotNull())
    layouts = pages_with_host.select(
        "layout", F.explode("outline.node").alias("node")
    ).distinct()
    trees = materialise(
        build_site_style_trees(_deduplicate_node_styles(pages_with_host)), "style_trees"
    )
    return join_lookup(layouts, trees, ["node"], spread_by="layout")


def _deduplicate_node_styles(parsed: DataFrame) -> DataFrame:
    """Return a single-entry ``outline`` per (wording, node, style), since duplicate pages may differ in markup."""
    entries = parsed.select("wording", F.explode("outline").alias("entry"))
    return entries.groupBy("wording", "entry.node", "entry.style").agg(
        F.array(F.min("entry")).alias("outline")
    )


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


def _merged(host: bytes, html: bytes) -> dict[str, list]:
    """Parse a page and map each element to its node in the site style tree.

    Sibling containers with the same signature are distinguished by position, while a run of paragraphs or list
    items maps to one node. A style is the sequence of a node's children, with consecutive duplicates collapsed.
    """
    tree = parse_page(html.decode(errors="replace"))
    nodes = [_hash(host.hex(), 0)]
    sibling_counts = Counter()
    children: dict[int, list[int]] = {nodes[0]: []}
    for parent, signature, role in zip(
        tree.parents[1:], tree.signatures[1:], tree.roles[1:]
    ):
        if role in (Role.CONTAINER, Role.SECTION, Role.TABLE_PART):
            sibling_counts[parent, signature] += 1
            signature = f"{signature} {sibling_counts[parent, signature]}"
        nodes.append(node := _hash(signature, nodes[parent]))
        children[nodes[parent]].append(node)
        children.setdefault(node, [])
    blocks: dict[int, dict[int, int]] = {node: {} for node in children}
    for text, owner in zip(tree.texts, tree.owners):
        blocks[nodes[owner]][_hash(text, 0)] = len(text)
    styles = [
        (node, _hash(str([child for child, _ in groupby(child_nodes)]), 0))
        for node, child_nodes in sorted(children.items())
    ]
    outline = [
        (node, style, sum(blocks[node].values()), list(blocks[node].items()))
        for node, style in styles
    ]
    page = Page(tree.parents, tree.roles, nodes, tree.texts, tree.owners, tree.linked)
    return vars(tree) | {
        "nodes": nodes,
        "outline": outline,
        "wording": _content_hash(page),
    }


def _content_hash(page: Page) -> int:
    """Hash a page's host and text, excluding boilerplate because ads and menus vary between duplicate pages."""
    non_link_lengths = [
        len(text) - link_length for text, link_length in zip(page.texts, page.linked)
    ]
    is_boilerplate = find_boilerplate(
        page, non_link_lengths, varies=[True] * len(page.nodes)
    )
    return _hash(
        "\n".join(
            text
            for text, owner in zip(page.texts, page.owners)
            if not is_boilerplate[owner]
        ),
        page.nodes[0],
    )
