"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The layouts of all pages on a host are merged into one tree. Template output has the same structure
and text on every page, while authored content varies. Each node's importance is therefore derived
from two entropies: *presentation* (its sequences of children) and *content* (the distribution of
its text blocks across pages). Low-importance branches are then pruned from each page.

Entropy cannot distinguish reader comments from an article and gives no signal for single-page
hosts, so markup hints also apply unless the tree contradicts them. A branch marked as boilerplate
(a menu, ad, etc.) is removed unless it holds most of the page's information. A branch marked as the
article is treated as the core (main content) unless it is the same on every page.

The tree is stored as one row per node and built by two aggregations with map-side combining. No
task ever collects all pages of a host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sigatlas.llm.dom import Page
from sigatlas.llm.rows import left_join_packed, unpack_rows
from sigatlas.llm.text import to_utf8_bytes
from sigatlas.llm.urls import url_host
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

# Prune branches whose importance is below this fraction of the page core's importance.
THRESHOLD = 0.5
# Each additional style of a node shifts weight from its content score to its presentation score.
ATTENUATION = 0.9
BOILERPLATE_WEIGHT = 0.0
# To find the core, descend while a child has more than this fraction of its parent's information.
CORE_SHARE = 2 / 3
# Outside the core, down-weight branches with less than this fraction of the page's information.
FULL_SHARE = 0.2
MIN_PAGES = 2
# About 50 MB per worker. Larger trees are joined to the pages instead of being broadcast.
MAX_BROADCAST_NODES = 200_000


class Importance(NamedTuple):
    """Site-wide node statistics. `content` and `presentation` range from 0 (constant) to 1 (unique)."""

    content: float
    presentation: float
    n_styles: int
    mean_chars: float


def _parse_pages(hosts: pa.Array, htmls: pa.Array) -> Iterator[Page]:
    for host, html in zip(hosts, htmls):
        yield Page(host.as_py(), html.as_py().decode("utf-8-sig", errors="replace"))


def _count_node_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pages per node and feature. A feature is a text block or a style (`chars` = 0)."""
    for batch in batches:
        page_counts = Counter()
        for page in _parse_pages(batch["host"], batch["html"]):
            styles = {node.key: " > ".join(node.style) for node in page.nodes}
            page_counts.update(
                (key, xxh64_intdigest(style) >> 1, 0) for key, style in styles.items()
            )
            blocks = ((page.nodes[index].key, text) for index, text in page.blocks)
            page_counts.update(
                {(key, xxh64_intdigest(text) >> 1, len(text)) for key, text in blocks}
            )
        if page_counts:
            columns = [*map(list, zip(*page_counts)), list(page_counts.values())]
            yield pa.record_batch(columns, ["node", "feature", "chars", "pages"])


def build_style_tree(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Compute the `Importance` of each `node` found on at least `min_pages` pages of its host.

    Pages without a host are treated as one site. Duplicate rows are counted once per occurrence.
    """
    sources = pages.select(
        to_utf8_bytes(url_host("url")).alias("host"),
        to_utf8_bytes("html").alias("html"),
    )
    features = (
        sources.mapInArrow(
            _count_node_features, "node long, feature long, chars long, pages long"
        )
        .groupBy("node", "feature", "chars")
        .agg(F.sum("pages").alias("pages"))
    )
    page_frequency = F.col("pages")
    is_style = F.col("chars") == 0
    n_pages = F.sum(F.when(is_style, page_frequency))
    total_chars = F.sum(page_frequency * F.col("chars"))

    def compute_diversity(weight: Column) -> Column:
        """Return 1 minus the weighted mean feature entropy across pages (log base `n_pages`)."""
        entropy = F.try_divide(
            F.sum(weight * F.log(page_frequency)), F.sum(weight) * F.log(n_pages)
        )
        return F.greatest(1 - F.coalesce(entropy, F.lit(0.0)), F.lit(0.0))

    nodes = features.groupBy("node").agg(
        F.round(compute_diversity(page_frequency * F.col("chars")), 9).alias("content"),
        F.round(compute_diversity(F.when(is_style, page_frequency)), 9).alias(
            "presentation"
        ),
        F.count_if(is_style).alias("n_styles"),
        (total_chars / n_pages).alias("mean_chars"),
        n_pages.alias("n_pages"),
    )
    return stage(nodes.filter(F.col("n_pages") >= min_pages))


@dataclass
class _Branch:
    """Scores for a page node and its subtree, based on site-wide statistics."""

    own_chars: float
    own_importance: float
    chars: float
    information: float
    has_headline: bool
    weight: float = 1.0
    importance: float = 0.0


def _compute_markup_weights(page: Page, exempt: Collection[int]) -> list[float]:
    """Compute each node's weight from its own markup and that of its ancestors."""
    weights = [1.0]
    for index, node in enumerate(page.nodes[1:], start=1):
        is_boilerplate = node.is_furniture and index not in exempt
        weights.append(BOILERPLATE_WEIGHT if is_boilerplate else weights[node.parent])
    return weights


def _find_content_wrappers(
    page: Page, tree: Mapping[int, tuple], baseline: list[_Branch]
) -> set[int]:
    """Find nodes that are marked as boilerplate but contain the main content.

    `baseline` holds the branch scores computed with all markup hints applied.
    """
    articles = page.articles()
    baseline_root = baseline[0]
    if articles and all(baseline[index].weight for index in articles):
        return set()
    has_article = any(baseline[index].weight for index in articles)
    has_headline = any(
        node.has_headline and branch.own_importance
        for node, branch in zip(page.nodes, baseline)
    )
    article_ancestors = page.with_ancestors(articles)
    candidates = {index for index, node in enumerate(page.nodes) if node.is_doubtful}
    branches = _score_branches(
        page, tree, _compute_markup_weights(page, exempt=candidates)
    )

    def is_content_wrapper(index: int) -> bool:
        if branches[index].information <= branches[0].information / 2:
            return False
        if index in article_ancestors or has_article:
            return index in article_ancestors
        has_evidence = page.nodes[index].key in tree or not baseline_root.information
        return branches[index].has_headline or has_evidence and not has_headline

    wrappers = set(filter(is_content_wrapper, candidates))
    wrappers |= page.with_ancestors(
        index for index in articles if page.nodes[index].within == "main"
    )
    return (
        wrappers
        if wrappers or has_article or baseline_root.information
        else article_ancestors
    )


def _score_branches_with_markup(page: Page, tree: Mapping[int, tuple]) -> list[_Branch]:
    baseline = _score_branches(page, tree, _compute_markup_weights(page, exempt=()))
    wrappers = _find_content_wrappers(page, tree, baseline)
    return (
        _score_branches(page, tree, _compute_markup_weights(page, exempt=wrappers))
        if wrappers
        else baseline
    )


def _score_branches(
    page: Page, tree: Mapping[int, tuple], weights: list[float]
) -> list[_Branch]:
    """Compute the composite importance of every branch, bottom-up."""
    # Siblings with the same name map to one style tree node and split its character count.
    own_chars, chars_by_key = Counter(), Counter()
    for index, text in page.blocks:
        own_chars[index] += len(text)
        chars_by_key[page.nodes[index].key] += len(text)
    branches, node_stats = [], []
    for index, node in enumerate(page.nodes):
        stats = Importance(*tree.get(node.key, (1.0, 0.0, 1, chars_by_key[node.key])))
        chars = (
            weights[index]
            * stats.mean_chars
            * own_chars[index]
            / max(chars_by_key[node.key], 1)
        )
        non_link_ratio = max(0.0, 1 - node.link_chars / max(own_chars[index], 1))
        score = weights[index] * stats.content * non_link_ratio
        branches.append(
            _Branch(
                chars, score, chars, chars * score, node.has_headline, weights[index]
            )
        )
        node_stats.append(stats)

    for node, branch, stats in reversed(list(zip(page.nodes, branches, node_stats))):
        content_weight = ATTENUATION ** (stats.n_styles - 1)
        content_score = branch.information / branch.chars if branch.chars else 0.0
        branch.importance = (
            content_weight * content_score + (1 - content_weight) * stats.presentation
        )
        if node.parent >= 0:
            parent = branches[node.parent]
            parent.chars += branch.chars
            parent.information += branch.information
            parent.has_headline |= branch.has_headline
    return branches


def _find_main_content_branch(page: Page, branches: list[_Branch]) -> int:
    core = 0
    for index, (node, branch) in enumerate(zip(page.nodes, branches)):
        if (
            node.parent == core
            and branch.information > CORE_SHARE * branches[core].information
        ):
            core = index
    return core


def _find_declared_content_branches(
    page: Page, branches: list[_Branch], inferred_core: _Branch
) -> set[int]:
    """Find branches marked as content, preferring a substantial article to its enclosing `main`."""

    def is_template(branch: _Branch) -> bool:
        return (
            branch.importance < THRESHOLD * inferred_core.importance
            and branch.chars < inferred_core.chars
        )

    declared = {index for index in page.articles() if branches[index].weight}
    if inferred_core.information > 2 * sum(
        branches[index].information for index in declared
    ):
        declared = {index for index in declared if not is_template(branches[index])}
    min_information = FULL_SHARE * max(
        (branches[index].information for index in declared), default=0
    )
    informative = (
        index for index in declared if branches[index].information >= min_information
    )
    return declared - page.with_ancestors(
        page.nodes[index].parent for index in informative
    )


def _extract_page_text(
    page: Page, tree: Mapping[int, tuple], threshold: float, use_markup: bool
) -> str:
    nodes = page.nodes
    uniform_weights = [1.0] * len(page.nodes)
    branches = (
        _score_branches_with_markup(page, tree)
        if use_markup
        else _score_branches(page, tree, uniform_weights)
    )
    inferred_core = _find_main_content_branch(page, branches)
    declared = (
        _find_declared_content_branches(page, branches, branches[inferred_core])
        if use_markup
        else set()
    )
    cores = declared or {inferred_core}
    cores_and_ancestors = page.with_ancestors(cores)
    min_importance = threshold * max(branches[core].importance for core in cores)
    lacks_headline = not any(branches[core].has_headline for core in cores)

    def should_keep_outside_core(
        importance: float, information: float, has_headline: bool
    ) -> bool:
        if not (has_headline and lacks_headline):
            share = 0.0 if declared else information / max(branches[0].information, 1.0)
            importance *= min(1.0, share / FULL_SHARE)
        return importance > min_importance

    in_core, keep_branch, keep_text = [], [], []
    for index, (node, branch) in enumerate(zip(nodes, branches)):
        in_core.append(index in cores or index > 0 and in_core[node.parent])
        if index in cores_and_ancestors:
            keep = True
        elif not (keep_branch[node.parent] and branch.weight):
            keep = False
        elif in_core[index]:
            # Authored lists and tables are unnamed, whereas template containers are named.
            keep = (
                not node.is_named
                or branch.has_headline
                or branch.importance >= min_importance
            )
        else:
            keep = should_keep_outside_core(
                branch.importance, branch.information, branch.has_headline
            )
        own_stats = (
            branch.own_importance,
            branch.own_importance * branch.own_chars,
            node.has_headline,
        )
        keep_branch.append(keep)
        keep_text.append(
            keep and (in_core[index] or should_keep_outside_core(*own_stats))
        )
    return " ".join(text for index, text in page.blocks if keep_text[index])


def _with_page_nodes(pages: DataFrame, tree: DataFrame) -> DataFrame:
    """Return each page as a `row` struct, with the style tree `nodes` that appear on it."""

    @F.arrow_udf("array<long>")
    def extract_node_keys(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        keys = (
            list({node.key for node in page.nodes})
            for page in _parse_pages(hosts, htmls)
        )
        return pa.array(keys, pa.list_(pa.int64()))

    page_key = F.struct("url", F.xxhash64("html").alias("digest"))
    node_key = F.explode_outer(
        extract_node_keys(to_utf8_bytes(url_host("url")), to_utf8_bytes("html"))
    )
    page_nodes = stage(
        pages.select(page_key.alias("key"), node_key.alias("node")).distinct()
    )
    nodes_agg = F.collect_list(F.struct("node", *Importance._fields)).alias("nodes")
    return left_join_packed(
        pages,
        page_key,
        stage(lookup(page_nodes, tree, "node").groupBy("key").agg(nodes_agg)),
    )


def extract_main_text(
    pages: DataFrame,
    tree: DataFrame,
    threshold: float = THRESHOLD,
    use_markup: bool = True,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add the main `text` of each page and its length in code points, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    retained blocks are joined with a space in document order. Null and empty pages produce empty
    text, duplicate rows produce identical text, and empty input produces empty output. Pages are
    parsed in full regardless of length or depth. Existing `text` and `n_chars` columns are
    overwritten; all other columns are preserved.

    Nodes missing from the tree are treated as unique to their page, so a tree from an earlier crawl
    can be applied to new pages. If `use_markup` is false, only the tree is used.
    """
    entries = tree.select(F.struct("node", *Importance._fields).alias("entry"))
    if tree.count() <= max_broadcast_nodes:
        stats_by_node = {node: tuple(stats) for ((node, *stats),) in entries.collect()}
        empty_nodes = F.array().cast(
            f"array<{entries.schema['entry'].dataType.simpleString()}>"
        )
        packed = pages.select(F.struct("*").alias("row"), empty_nodes.alias("nodes"))
    else:
        stats_by_node = {}
        packed = _with_page_nodes(pages, tree)
    broadcast_stats = pages.sparkSession.sparkContext.broadcast(stats_by_node)

    @F.arrow_udf("string")
    def extract_texts(
        hosts: pa.Array, htmls: pa.Array, joined_nodes: pa.Array
    ) -> pa.Array:
        texts = []
        for page, nodes in zip(_parse_pages(hosts, htmls), joined_nodes):
            page_stats = {
                entry.pop("node"): tuple(entry.values())
                for entry in nodes.as_py() or ()
            }
            texts.append(
                _extract_page_text(
                    page, page_stats or broadcast_stats.value, threshold, use_markup
                )
            )
        return pa.array(texts, pa.string())

    text = extract_texts(
        to_utf8_bytes(url_host("row.url")), to_utf8_bytes("row.html"), "nodes"
    ).alias("text")
    extracted = packed.select("row", text)
    return unpack_rows(
        extracted, text=F.col("text"), n_chars=F.length("text").cast("long")
    )
