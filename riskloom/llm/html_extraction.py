"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree by grouping their branches by name. Branches whose
presentation and content barely vary across pages are treated as template, and those that vary as
main content. Each page is then mapped onto its site's tree and low-importance branches are pruned.

Entropy cannot distinguish an article from rotating ads or comments, and gives no signal for single-page
sites. Link text and branches that the markup identifies as boilerplate therefore get zero weight.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import WorkerCache, slice_batches
from riskloom.llm.corpus import normalize_pages
from riskloom.llm.html_layout import Block, Branch, Layout, digest
from riskloom.llm.workspace import dropping_shuffle_files
from riskloom.operators.skew import broadcast_or_salted_join, salted_join
from riskloom.runtime import (
    hint_shuffle_join,
    max_broadcast_bytes,
    checkpoint_with_metrics,
    checkpoint_df,
)

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

# A branch's children contribute to its importance with weight _ATTENUATION ** n_styles.
_ATTENUATION = 0.9
# Minimum share of the parent's weight needed to become the main branch, with and without the page title.
_TITLED_SHARE, _UNTITLED_SHARE = 0.5, 0.85
# Branches with a higher fraction of link text are treated as link lists.
_MAX_LINK_DENSITY = 0.7
# Siblings with the same label are treated as sections of one text, except for these generic labels.
_GENERIC_TAGS = ("div", "table", "td")

# Estimated in-memory size of a branch table.
_TREE_BYTES_SQL = "coalesce(sum(2 * octet_length(node.host) + 192), 0)"

_FEATURE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **dict.fromkeys(("branch", "parent", "feature", "chars"), pa.int64()),
    }
)


class Importance(NamedTuple):
    """Scores in [0, 1] for a branch's own text (``content``) and its whole subtree (``composite``)."""

    content: float = 1.0
    composite: float = 1.0


def _extract_branch_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each page and branch, emit one style row (``chars`` = 0) and one row per distinct text block."""
    for batch in slice_batches(batches, "html"):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            layout = Layout(html)
            features = {(branch, branch.style, 0) for branch in layout.branches}
            features.update(
                (block.branch, block.text, len(block.text)) for block in layout.blocks
            )
            rows += [
                (
                    host,
                    branch.name,
                    branch.parent and branch.parent.name,
                    digest(value),
                    chars,
                )
                for branch, value, chars in features
            ]
        yield pa.record_batch(list(zip(*rows)), _FEATURE_SCHEMA)


def _aggregate_branches(pages: DataFrame) -> DataFrame:
    """Compute entropies for branches on two or more pages of a host, using their page count as the log base."""
    features = pages.select("host", "html").mapInArrow(
        _extract_branch_features,
        "host string, branch long, parent long, feature long, chars long",
    )
    is_style, n = F.col("chars") == 0, F.col("count")
    branch_stats = (
        features.groupBy(*features.columns)
        .count()
        .groupBy("host", "branch", "parent")
        .agg(
            F.sum(F.when(is_style, n)).alias("n_pages"),
            F.count_if(is_style).alias("n_styles"),
            F.sum(F.when(is_style, n * F.ln(n))).alias("style_sum"),
            F.try_divide(
                F.sum(F.col("chars") * n * F.ln(n)), F.sum(F.col("chars") * n)
            ).alias("spread"),
        )
    )
    return branch_stats.filter("n_pages > 1").selectExpr(
        "struct(host, branch) AS node",
        "if(parent IS NULL, NULL, struct(host, parent AS branch)) AS ancestor",
        *("n_pages", "n_styles"),
        "round(1 - style_sum / n_pages / ln(n_pages), 9) AS presentation",
        "round(1 - spread / ln(n_pages), 9) AS content",
    )


def _compute_importances(pages: DataFrame) -> tuple[DataFrame, int]:
    """Return ``content`` and ``composite`` importance per ``node`` (host, branch), and the table's size in bytes.

    A composite score is the branch's own score plus a weighted sum of its children's composites. Each iteration
    propagates scores up one edge, then doubles the edges' span (pointer jumping), so depth d takes log2(d) iterations.
    """
    with dropping_shuffle_files(pages.sparkSession):
        branches, metrics = checkpoint_with_metrics(
            _aggregate_branches(pages.filter("host != ''")), n_bytes=_TREE_BYTES_SQL
        )
    n_bytes = metrics["n_bytes"]
    children = branches.filter("ancestor IS NOT NULL").select(
        "node", "ancestor", F.col("n_pages").alias("weight")
    )
    child_totals = children.groupBy(F.col("ancestor").alias("node")).agg(
        F.sum("weight").alias("child_pages")
    )
    branch_stats = branches.join(hint_shuffle_join(child_totals), "node", "left")
    attenuation = F.pow(F.lit(_ATTENUATION), "n_styles")
    total_weight = F.expr("coalesce(child_pages, 0) + if(content IS NULL, 0, n_pages)")
    text_score = F.coalesce(
        F.try_divide(F.expr("n_pages * coalesce(content, 0)"), total_weight), F.lit(1.0)
    )
    nodes = branch_stats.select(
        "node",
        "content",
        ((1 - attenuation) * F.col("presentation") + attenuation * text_score).alias(
            "composite"
        ),
    )

    edges = children
    next_hops = branch_stats.select(
        "node", "node", F.try_divide(attenuation, total_weight)
    )
    while True:
        joined = broadcast_or_salted_join(
            edges,
            next_hops.toDF("ancestor", "next", "factor"),
            metrics["n_bytes"],
            "ancestor",
            ["node"],
        )
        edges, metrics = checkpoint_with_metrics(
            joined.selectExpr("node", "next AS ancestor", "weight * factor AS weight"),
            n_bytes=_TREE_BYTES_SQL,
        )
        if not metrics["n_bytes"]:
            return nodes.withColumn("composite", F.round("composite", 12)), n_bytes
        contributions = edges.join(hint_shuffle_join(nodes), "node").selectExpr(
            "ancestor", "NULL", "weight * composite"
        )
        aggregates = F.max("content").alias("content"), F.sum("composite").alias(
            "composite"
        )
        with dropping_shuffle_files(pages.sparkSession):
            nodes = checkpoint_df(
                nodes.union(contributions).groupBy("node").agg(*aggregates)
            )
        next_hops = edges


def _with_host(pages: DataFrame) -> DataFrame:
    return normalize_pages(pages).withColumn(
        "host",
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)),
    )


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Build a ``tree`` per multi-page ``host``, with the ``content`` and ``composite`` importance of each ``branch``.

    Each tree collects all branches found on two or more pages into a single row for inspection.
    Extraction uses one row per branch, so it does not require a tree to fit in a single row.
    """
    nodes, _ = _compute_importances(_with_host(pages))
    tree = F.sort_array(F.collect_list(F.struct("branch", "content", "composite")))
    return (
        nodes.select("node.*", "content", "composite")
        .groupBy("host")
        .agg(tree.alias("tree"))
    )


def _group_by_host(nodes: pa.Table) -> dict[str, dict[int, Importance]]:
    trees = defaultdict(dict)
    for host, branch, *importance in zip(*nodes.to_pydict().values()):
        trees[host][branch] = Importance(*importance)
    return dict(trees)


def _extract_branch_names(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        names = [
            [branch.name for branch in Layout(html).branches]
            for html in batch["html"].to_pylist()
        ]
        yield batch.select(["page_id", "host"]).append_column(
            "names", pa.array(names, pa.list_(pa.int64()))
        )


def _with_page_tree(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a ``tree`` column with the importance scores of the page's own branches, or null if there are none."""
    pages_with_host = pages.filter("host != ''").select("page_id", "host", "html")
    branch_names = checkpoint_df(
        pages_with_host.mapInArrow(
            _extract_branch_names, "page_id long, host string, names array<long>"
        )
    )
    page_nodes = branch_names.withColumn("branch", F.explode("names")).select(
        "page_id", F.struct("host", "branch").alias("node")
    )
    tree = F.collect_list(F.struct("node.branch", "content", "composite")).alias("tree")
    with dropping_shuffle_files(pages.sparkSession):
        trees = checkpoint_df(
            salted_join(page_nodes, nodes, "node", ["page_id"])
            .groupBy("page_id")
            .agg(tree)
        )
    return pages.join(hint_shuffle_join(trees), "page_id", "left")


def _find_boilerplate(layout: Layout) -> set[Branch]:
    """Return branches marked as boilerplate and their descendants. Wrappers around the titled article are exempt."""
    wrappers = {
        block.branch
        for block in layout.blocks
        if block.is_title and block.branch.within_article
    }
    wrappers.update(
        branch for branch in layout.branches if branch.label.startswith("main")
    )
    for branch in reversed(layout.branches):
        if branch in wrappers:
            wrappers.add(branch.parent)
    boilerplate = set()
    for branch in layout.branches:
        if branch.parent in boilerplate or (
            branch.is_furniture and branch not in wrappers
        ):
            boilerplate.add(branch)
    return boilerplate


def _find_main_branch(
    layout: Layout, blocks: list[Block], tree: Mapping[int, Importance]
) -> Branch:
    """Find the main branch by descending while a single child contains the title and most of the important text."""
    weight = defaultdict(float)
    title_branches = set()
    article_branches = set()
    for block in blocks:
        importance = tree.get(block.branch.name, Importance())
        weight[block.branch] += (len(block.text) - block.link_chars) * (
            importance.composite + 1e-6
        )
        if block.is_title:
            title_branches.add(block.branch)
        if block.branch.within_article:
            article_branches.add(block.branch)
    for branch in reversed(layout.branches):
        weight[branch.parent] += weight[branch]
        for marked in (title_branches, article_branches):
            if branch in marked:
                marked.add(branch.parent)

    main = layout.branches[0]
    while candidates := [child for child in main.children if weight[child]]:
        article_ancestors = () if main.within_article else article_branches
        articles = [
            child
            for child in candidates
            if child.is_article or child in article_ancestors
        ]
        best = max(
            articles or candidates,
            key=lambda child: (
                bool(articles) and child in title_branches,
                weight[child],
            ),
        )
        share = weight[best] / weight[main]
        if main in title_branches and best not in title_branches:
            break
        if not (articles and best in title_branches):
            has_repeated_label = (
                best.label not in _GENERIC_TAGS
                and sum(child.label == best.label for child in candidates) > 1
            )
            is_fragment = (
                main.within_article or has_repeated_label or best.label.startswith("p.")
            ) and not articles
            if is_fragment or share < (
                _TITLED_SHARE if best in title_branches or articles else _UNTITLED_SHARE
            ):
                break
        main = best
    return main


def extract_page_text(
    html: str, tree: Mapping[int, Importance], threshold: float = 0.25
) -> str:
    """Extract the main branch's text, dropping blocks below ``threshold`` times the page's mean importance."""
    layout = Layout(html)
    chars = defaultdict(int)
    link_chars = defaultdict(int)
    for block in layout.blocks:
        chars[block.branch] += len(block.text)
        link_chars[block.branch] += (
            0 if block.is_title or block.branch.is_article else block.link_chars
        )
    boilerplate = _find_boilerplate(layout)
    importance = {
        branch: tree.get(branch.name, Importance()).content
        for branch in chars
        if branch not in boilerplate
        and link_chars[branch] <= _MAX_LINK_DENSITY * chars[branch]
    }
    if not importance:
        return ""
    # The threshold is relative to the page mean so that a site of identical pages still yields text.
    mean = sum(chars[branch] * score for branch, score in importance.items()) / sum(
        map(chars.get, importance)
    )
    important_branches = {
        branch
        for branch, score in importance.items()
        if score >= threshold * mean or branch.is_article
    }
    blocks = [block for block in layout.blocks if block.branch in important_branches]

    main_subtree = {_find_main_branch(layout, blocks, tree)}
    main_subtree.update(
        branch for branch in layout.branches if branch.parent in main_subtree
    )
    return "\n".join(block.text for block in blocks if block.branch in main_subtree)


def extract_main_text(pages: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` per page, with whitespace-collapsed blocks joined by newlines.

    The text is empty if the HTML is null or has no article. A page whose URL is null or has no host
    is treated as a single-page site. Rows with a null id are dropped, rows with the same id are
    counted once, and empty input returns no rows.
    """
    pages_with_host = _with_host(pages)
    nodes, n_bytes = _compute_importances(pages_with_host)
    if n_bytes <= max_broadcast_bytes(pages.sparkSession):
        site_trees = WorkerCache(
            pages.sparkSession,
            _group_by_host,
            nodes.select("node.*", "content", "composite").toArrow(),
        )

        def iter_trees(batch: pa.RecordBatch) -> Iterator[Mapping[int, Importance]]:
            return (
                site_trees.get().get(host, {}) for host in batch["host"].to_pylist()
            )

    else:
        pages_with_host = _with_page_tree(pages_with_host, nodes)

        def iter_trees(batch: pa.RecordBatch) -> Iterator[Mapping[int, Importance]]:
            for tree in batch["tree"]:
                yield {
                    node["branch"]: Importance(node["content"], node["composite"])
                    for node in tree.as_py() or ()
                }

    def extract_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [
                extract_page_text(html, tree, threshold)
                for html, tree in zip(batch["html"].to_pylist(), iter_trees(batch))
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    return pages_with_host.mapInArrow(
        extract_texts, "page_id long, url string, text string"
    )
