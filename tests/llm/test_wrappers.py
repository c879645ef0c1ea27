"""Check wrapper induction on synthetic sites with known article text."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoremill.llm import article, dom
from scoremill.llm.wrappers import extract_articles, induce_wrappers
from tests.llm.corpus import PAGES_SCHEMA, random_text
from tests.rows import to_multiset, records

FRAGMENTS = f"<p> </p> <div> </div> <h1> <a href=x> </a> <li> <article> <nav> <!-- <![ < & x &#{'9' * 5000}".split()


def make_article_paragraphs(seed: int) -> list[str]:
    return [
        random_text(seed, 5),
        *(random_text(100 * seed + i + 1000, 25) for i in range(1 + seed * 7 % 40)),
    ]


def unlabelled_page(seed: int) -> str:
    """Build a page with no markup identifying its boilerplate, and with an ad and comments that vary by page."""
    title, *paragraphs = make_article_paragraphs(seed)
    comments = "".join(
        f"<div><p>{random_text(seed + i + 9000, 2)}</p><p>{random_text(seed + i, 40)}</p></div>"
        for i in range(seed % 4)
    )
    return (
        f"<div><div>The Daily Example</div><div><a href=/>Home</a> <a href=/{seed}>{random_text(seed, 1)}</a></div></div>"
        f"<div>{random_text(seed + 500, 12)}</div>"
        f"<div><h1>{title}</h1><p>Our editors choose every story.<p>{'<p>'.join(paragraphs)}<p>Tell a friend.</div>"
        f"<div>{comments}</div><div>Printed on recycled electrons</div>"
    )


def labelled_page(seed: int) -> str:
    title, *paragraphs = make_article_paragraphs(seed)
    return (
        f"<!doctype html><html><head><title>{title}</title><script>var t = '</p>';</script></head><body>"
        f"<header><h1>Site {seed}</h1></header><nav><ul><li>{random_text(seed, 3)}</ul></nav><main><article>"
        f"<header><h1>{title}</h1></header><div class='top-ad'>{random_text(seed + 500, 9)}</div><p>{'</p><p>'.join(paragraphs)}"
        f"<section id=readerComments><article>{random_text(seed + 600, 900)}</article></section></article></main>"
        f"<aside>{random_text(seed + 700, 300)}</aside><form>Sign up<button>Go</button></form><footer>{random_text(seed + 800, 9)}"
    )


def extract_without_wrapper(html: str) -> str:
    tree = dom.parse(html)
    article.remove_boilerplate(tree)
    return article.extract_article_text(tree, set(), None)


def extract_with_wrappers(pages):
    return extract_articles(pages, induce_wrappers(pages))


def test_templates_are_learned_for_each_host(table):
    rows = [(n, f"https://plain.example/{n}", unlabelled_page(n)) for n in range(30)]
    rows += [
        (n, f"http://user@RICH.example:80/{n}?q", labelled_page(n))
        for n in range(30, 40)
    ]
    rows += [
        (40, "https://lonely.example/", labelled_page(40)),
        (41, None, labelled_page(41)),
    ]
    articles_df = extract_with_wrappers(table(rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert to_multiset(articles_df) == to_multiset(
        (n, "\n\n".join(make_article_paragraphs(n))) for n in range(42)
    )
    assert "Tell a friend." in extract_without_wrapper(unlabelled_page(1))


def test_duplicate_articles_are_not_treated_as_templates(table):
    rows = [
        (n, f"https://plain.example/{n}", unlabelled_page(min(n, 3))) for n in range(40)
    ]
    page = labelled_page(3)
    edited = [
        (n, "https://rich.example/", page.replace("<section", f"<p>Edit {n}<section"))
        for n in (50, 51, 52)
    ]
    text_by_page_id = {
        row["page_id"]: row["text"]
        for row in records(extract_with_wrappers(table(rows + edited, PAGES_SCHEMA)))
    }
    assert text_by_page_id[39] == "\n\n".join(make_article_paragraphs(3))
    assert text_by_page_id[50] == "\n\n".join([*make_article_paragraphs(3), "Edit 50"])


def test_edge_case_pages(table):
    paragraphs = [random_text(n, 3) for n in range(20_000)]
    cases = [
        (1, "https://a.example/", None, ""),
        (2, "https://a.example/", "", ""),
        (None, "not a url", "bare 😀 text", "bare 😀 text"),
        (3, "https://b.example/", "<p>twice</p>", "twice"),
        (3, "https://b.example/", "<p>twice</p>", "twice"),
        (4, "https://c.example/", "<div>" * 5000 + "deep<script>x()</script>", "deep"),
        (
            5,
            "https://d.example/",
            "<article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
    ]
    articles_df = extract_with_wrappers(
        table([case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert to_multiset(articles_df) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert not to_multiset(extract_with_wrappers(table([], PAGES_SCHEMA)))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; b&#233;\n c<b>d</b><br>e</p><!-- <p>no</p> -->",
            "a &amp; bé cd e",
        ),
        (
            "<article><p><b>open<br><p>next<ul><li>one<li>two</ul>",
            "open\n\nnext\n\none\n\ntwo",
        ),
        (
            "<article>first<br> <br>second<p hidden>no</p><i style='display: none'>no</i>",
            "first\n\nsecond",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><p>See <a href=x>this</a> now",
            "a\n\nb\n\nc\n\nSee this now",
        ),
        (
            "<article><p>body<div><h3>3 Comments</h3><p>no</div><ul><li><a href=a>A</a><li><a href=b>B</a></ul>",
            "body",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>body</div></form>",
            "Title\n\nbody",
        ),
        (
            "<div><h1>Title</h1></div><div><p>first<p>second</div><div>other</div>",
            "Title\n\nfirst\n\nsecond",
        ),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        (
            "<div><div class=post-header><h1>Title</h1></div><p>body<div><a href=x>Next</a></div></div>",
            "Title\n\nbody",
        ),
        ("<div>advert</div><article></article>", ""),
    ],
)
def test_single_page_extraction(html, text):
    assert extract_without_wrapper(html) == text


@pytest.mark.parametrize("opening", ["<div>", "<span>", "<font>"])
@pytest.mark.parametrize("depth", [126, 200, 20_000])
def test_boilerplate_is_removed_at_any_nesting_depth(opening, depth):
    page = (
        "<nav>menu</nav><div>teaser</div><article><h1>Title</h1><div class=advert><div>buy</div>now</div>"
        "<p>body<p hidden>no</p><ul><li><a href=a>A</a><li><a href=b>B</a></ul></article><footer>imprint</footer>"
    )
    assert extract_without_wrapper(opening * depth + page) == "Title\n\nbody"


def test_deeply_nested_end_tags_close_matching_elements():
    assert (
        extract_without_wrapper(
            f"<article><div class=advert>{'<div>' * 200}buy{'</div>' * 200}now</div><p>body"
        )
        == "body"
    )


def test_templates_are_learned_beyond_model_depth_limit(table):
    rows = [
        (n, f"https://plain.example/{n}", "<div>" * 2000 + unlabelled_page(n))
        for n in range(4, 40, 4)
    ]
    rows += [
        (n, f"https://rich.example/{n}", "<div>" * 2000 + labelled_page(n))
        for n in range(40, 45)
    ]
    articles_df = extract_with_wrappers(table(rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert to_multiset(articles_df) == to_multiset(
        (n, "\n\n".join(make_article_paragraphs(n))) for n, _, _ in rows
    )


def test_simple_tree_matching_preserves_order_and_ancestry():
    left = dom.parse("<ul><li></li><li></li></ul><div><p></p></div><table></table>")
    right = dom.parse(
        "<div><p></p></div><ul><li></li><li></li><li></li></ul><section><table></table></section>"
    )
    score, matches = dom.simple_tree_matching(left, right)
    assert (score, [child.tag for child, _, _ in matches]) == (4, ["ul"])


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_any_markup_aligns_with_its_own_model(parts):
    tree = dom.parse(" ".join(parts))
    dom.align(tree, dom.from_model(dom.to_model(tree)))
    text = extract_without_wrapper(" ".join(parts))
    assert text == text.strip()
