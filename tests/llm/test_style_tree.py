"""Tests for main text extraction with style trees. All sites are synthetic."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigatlas.llm.dom import Page
from sigatlas.llm.queries import main_texts
from sigatlas.llm.style_tree import build_style_tree, extract_main_text
from sigatlas.llm.tables import read_corpus_table
from tests.llm.corpus import preserves_colliding_columns, pages, prose, with_clashes

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    f"&#{'9' * 5000};": "\ufffd",
    "just  text, 1 < 2": "just text, 1 < 2",
    "<p>a<b>b</b>c<br>d<p>&lt;e&gt; &amp;amp;&nbsp;&#x1F600;\n f": "abc d <e> &amp; 😀 f",
    "<TITLE>t</TITLE><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p title='>'>a": "a",
    "<script>x='</scripts>'; hide()</SCRIPT\n>shown": "shown",
    "before<script>" + "</script " * 200_000: "before",
    "<nav><a>Home</a></nav><footer>Legal</footer>": "",
    "</div></p><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><p cut": "one two 3 4",
    "<nav>m</nav><article class='comments-open'>kept<p class=comment>no</article>": "kept",
    "<div><h1>Site</h1></div><main><article><h1>Title</h1><p>Text<div id=commentList>Hi</div>"
    "<article class=comment>Reply</article></article><section>Next</section></main>": "Title Text",
    "<main><h1>Title</h1><article>Text</article></main>": "Title Text",
    "<form><nav>m</nav><article>kept</article></form>": "kept",
    "<div class='has-sidebar'><header>Site</header><div id='cookie-notice'>We use cookies</div>"
    "<article><header><h1>Title</h1></header><p>One <span hidden>no</span></p>"
    "<div class='ad-slot'>Buy</div><form>Sign up</form><p>Two</p><footer>Tags</footer></article>"
    "<section class='comments'><article>First!</article></section><aside>More</aside></div>": (
        "Title One Two"
    ),
    "<div>" * 20_000 + "deep" + "<p>long" * 50_000: "deep" + " long" * 50_000,
}


def flat(text):
    return " ".join(text.split())


def unmarked_page(number):
    """Return (HTML, article text) for a page with no semantic markup identifying the article."""
    title = prose(number, 5)
    body = [prose(100 * number + k, 60) for k in range(3)]
    page = (
        "<div><div>The Daily Example</div><div><a>Home</a> <a>Sport</a></div>"
        f"<div>Visitor {number}</div></div><div class=x1>{prose(number % 2, 8)}</div>"
        f"<div><div><h1>{title}</h1></div><div><p>{body[0]}<p>The same line.<p>{body[1]}"
        f"<div class=x2>Tell a friend about us</div><ul><li>yes<li>no</ul><p>{body[2]}</div></div>"
        f"<div>{prose(-1, 400)}</div>"
    )
    return page, flat(f"{title} {body[0]} The same line. {body[1]} yes no {body[2]}")


def extract_text_by_html(pages_df, **options):
    rows = extract_main_text(pages_df, build_style_tree(pages_df), **options).collect()
    assert len(rows) == pages_df.count() and preserves_colliding_columns(rows)
    assert all(row.n_chars == len(row.text) for row in rows)
    return {row.html: row.text for row in rows}


@pytest.mark.parametrize(
    "options", [{}, {"use_markup": False}, {"max_broadcast_nodes": 0}]
)
def test_style_tree_detects_boilerplate_without_semantic_markup(spark, options):
    expected = dict(map(unmarked_page, range(2, 14)))
    rows = [(i, f"http://news.example/{i}", page) for i, page in enumerate(expected)]
    # Text that is boilerplate on one host still counts as content on another.
    standalone_page = f"<div>{prose(-1, 400)}</div>"
    pages_df = with_clashes(
        pages(spark, [*rows, rows[0], (None, None, standalone_page)])
    )
    assert extract_text_by_html(pages_df, **options) == {
        **expected,
        standalone_page: flat(prose(-1, 400)),
    }


def test_handles_single_page_hosts_and_malformed_html(spark):
    rows = [
        (i, f"http://host{i}.example/", page)
        for i, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert extract_text_by_html(with_clashes(pages(spark, rows))) == SINGLE_PAGE_CASES


def test_preserves_article_when_host_has_only_duplicate_pages(spark):
    expected = {
        "<nav>Menu</nav><article><p class=lead>Same</p><p>text</article><div>x</div>": "Same text",
        "<nav>Menu</nav><div class=story>Same story</div>": "Same story",
    }
    rows = [
        (i, f"http://host{len(page)}/{i}", page) for page in expected for i in range(5)
    ]
    assert extract_text_by_html(with_clashes(pages(spark, rows))) == expected


def test_computes_node_entropies(spark):
    fragments = ["<p>aa", "<p>aa", "<p>bb", "<h2>cc</h2>"]
    rows = [
        (i, "http://host/", f"<div>{content}</div>")
        for i, content in enumerate(fragments)
    ]
    [node] = build_style_tree(pages(spark, rows)).filter("mean_chars > 0").collect()
    presentation_entropy = -sum(p * math.log(p, 4) for p in (0.75, 0.25))
    assert node[1:] == pytest.approx((0.75, presentation_entropy, 2, 2.0, 4))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a> </ < > = ' <!-- x &#0; /".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    page = Page("host", "".join(fragments))
    assert all(node.parent < index for index, node in enumerate(page.nodes))


def test_empty_input_returns_no_texts(spark):
    assert extract_text_by_html(with_clashes(pages(spark, []))) == {}


def test_extracts_exact_article_text_from_sample_pages(spark, medium):
    expected = {}
    for page in read_corpus_table(spark, medium, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = flat(html.unescape(re.sub("<[^>]*>", " ", article)))
    assert (
        dict(main_texts(spark, medium).select("page_id", "text").collect()) == expected
    )


# Templates with misleading markup. All text outside the format placeholders is boilerplate.
MISLEADING_TEMPLATES = [
    "<a href=#c>Skip to content</a><div class='content-sidebar-wrap'><main><article><h1>{0}</h1>"
    "<p>{1}<p>{2}</article></main><div class=sidebar>Archives</div></div>",
    "<form id=aspnetForm><div class=menu>Home</div><div><h1>{0}</h1><p>{1}<p>{2}</div></form>",
    "<div>Slogan</div><div class=sidebar-right><div><p>{0}<p>{1}<p>{2}</div><aside>x</aside></div>",
    "<article><h2 id=related-work>{0}</h2><section id=social-history>{1}</section>"
    "<pre><span class=hljs-comment>{2}</span></pre><div class=social-links>Like</div></article>",
    "<article><h1>{0}</h1><article>{1}</article><article>{2}</article></article>",
    "<article>Join our club</article><div><h1>{0}</h1><p>{1}<p>{2}</div>",
    "<div><h1>{0}</h1><p>{1}<p>{2}</div><div id=comments><p>No: {1} {1} {2} {2} {2}</div>",
    "<div>" * 300
    + "<div>Site slogan</div><article><header><h1>{0}</h1></header><p>{1}<p>{2}",
]


def generate_misleading_site(number, n_pages):
    for page_id in range(100 * number, 100 * number + n_pages):
        fields = [
            prose(3 * page_id + i, n_words) for i, n_words in enumerate((5, 40, 60))
        ]
        row = (
            page_id,
            f"http://site{number}.example/{page_id}",
            MISLEADING_TEMPLATES[number].format(*fields),
        )
        yield row, flat(" ".join(fields))


def test_query_prefers_style_tree_over_misleading_markup(spark, tmp_path):
    expected = dict(
        page
        for n in range(len(MISLEADING_TEMPLATES))
        for page in generate_misleading_site(n, 12)
    )
    pages_df = pages(spark, list(expected))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected_by_id = {row[0]: text for row, text in expected.items()}
    assert (
        dict(main_texts(spark, tmp_path).select("page_id", "text").collect())
        == expected_by_id
    )

    empty_tree_rows = extract_main_text(
        pages_df, build_style_tree(pages_df.limit(0))
    ).collect()
    assert {
        row.page_id // 100
        for row in empty_tree_rows
        if row.text != expected_by_id[row.page_id]
    } == {2, 5}


def reference_style_tree(parsed_pages):
    """Compute statistics directly from their definitions for each node on at least two pages."""
    occurrences, tree = defaultdict(list), {}
    for page in parsed_pages:
        for key, style in {node.key: tuple(node.style) for node in page.nodes}.items():
            blocks = {
                text for index, text in page.blocks if page.nodes[index].key == key
            }
            occurrences[key].append((style, blocks))
    for key in (key for key in occurrences if len(occurrences[key]) > 1):
        n_pages, styles = len(occurrences[key]), Counter(
            style for style, _ in occurrences[key]
        )
        blocks = [text for _, page_blocks in occurrences[key] for text in page_blocks]
        n_chars = sum(map(len, blocks))
        content_entropy = sum(
            len(text) / n_chars * math.log(blocks.count(text), n_pages)
            for text in blocks
        )
        presentation_entropy = -sum(
            n / n_pages * math.log(n / n_pages, n_pages) for n in styles.values()
        )
        tree[key] = [
            round(1 - content_entropy, 9),
            presentation_entropy,
            len(styles),
            n_chars / n_pages,
            n_pages,
        ]
    return tree


class ReferenceBranch:
    """Reference implementation that recursively scores and prunes a subtree, ignoring markup hints."""

    def __init__(self, page, tree, index=0):
        self.index, self.node = index, page.nodes[index]
        child_indexes = (i for i, node in enumerate(page.nodes) if node.parent == index)
        self.children = [ReferenceBranch(page, tree, i) for i in child_indexes]
        length = sum(len(text) for i, text in page.blocks if i == index)
        same_key_chars = sum(
            len(text) for i, text in page.blocks if page.nodes[i].key == self.node.key
        )
        content, presentation, n_styles, mean_chars, _ = tree.get(
            self.node.key, (1, 0, 1, same_key_chars, 1)
        )

        own_chars = length and mean_chars * length / same_key_chars
        self.own_importance = content * max(
            0, 1 - self.node.link_chars / max(length, 1)
        )
        self.own_information = own_chars * self.own_importance
        self.chars = own_chars + sum(child.chars for child in self.children)
        self.information = self.own_information + sum(
            child.information for child in self.children
        )
        self.has_headline = self.node.has_headline or any(
            child.has_headline for child in self.children
        )
        weight = 0.9 ** (n_styles - 1)
        density = self.chars and self.information / self.chars
        self.importance = weight * density + (1 - weight) * presentation

    def trunk(self):
        dominant = [
            child
            for child in self.children
            if 3 * child.information > 2 * self.information
        ]
        return [self, *(dominant[0].trunk() if dominant else ())]

    def kept(self, main_path, in_core=False):
        """Yield the indexes of the nodes in this subtree whose text is retained."""
        threshold, in_core = (
            main_path[-1].importance / 2,
            in_core or self is main_path[-1],
        )

        def is_significant(importance, information, has_headline):
            weight = min(1, 5 * information / max(main_path[0].information, 1))
            is_only_headline = has_headline and not main_path[-1].has_headline
            return importance * (1 if is_only_headline else weight) > threshold

        def should_keep(branch):
            if in_core:
                return (
                    not branch.node.is_named
                    or branch.has_headline
                    or branch.importance >= threshold
                )
            return branch in main_path or is_significant(
                branch.importance, branch.information, branch.has_headline
            )

        if in_core or is_significant(
            self.own_importance, self.own_information, self.node.has_headline
        ):
            yield self.index
        for child in filter(should_keep, self.children):
            yield from child.kept(main_path, in_core)


def test_importances_and_texts_match_reference_style_tree(spark):
    rows = [
        row
        for n in range(len(MISLEADING_TEMPLATES))
        for row, _ in generate_misleading_site(n, n + 1)
    ]
    rows += [
        (-1 - n, "http://news.example/", unmarked_page(n % 5)[0]) for n in range(12)
    ]
    parsed_pages = {
        page_id: Page(url.split("/")[2], markup) for page_id, url, markup in rows
    }
    pages_df = pages(spark, rows)
    reference_tree = reference_style_tree(parsed_pages.values())

    tree = build_style_tree(pages_df)
    actual = {node: stats for node, *stats in tree.collect()}
    assert actual == {
        key: pytest.approx(stats, abs=1e-8) for key, stats in reference_tree.items()
    }

    expected = {}
    for page_id, page in parsed_pages.items():
        root = ReferenceBranch(page, reference_tree)
        retained_indexes = set(root.kept(root.trunk()))
        expected[page_id] = " ".join(
            text for index, text in page.blocks if index in retained_indexes
        )
    texts = extract_main_text(pages_df, tree, use_markup=False).select(
        "page_id", "text"
    )
    assert dict(texts.collect()) == expected
