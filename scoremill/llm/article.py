"""Extract the article from the non-template text of a page aligned with its host's template.

Ads, teasers and comments vary between pages just as the article does. They are identified by their markup, by their
link density, and by their position outside the slot that holds most of the host's non-template text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass

from scoremill.llm.dom import HEADING_TAGS, TEXT_TAG, Node

CONTAINER_TAGS = frozenset("article body center div form main section td".split())
MAX_LINK_DENSITY = 0.7
# Score multiplier for a container, applied once if it is the host's content slot and once if it is an article element.
PREFERENCE_FACTOR = 4
BOILERPLATE_TITLE_PATTERN = re.compile(
    r"\W*(\d+ )?(advertisement|sponsored|(reader |user )?comments?|responses|replies|leave a (comment|reply)"
    r"|related (articles|posts|stories)|share this)\W*\d*\W*",
    re.IGNORECASE,
)


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregate statistics for an element and its descendants."""

    has_h1: bool
    has_main: bool
    n_texts: int = 0
    chars: int = 0
    link_chars: int = 0


def _compute_subtree_stats(root: Node) -> dict[Node, _SubtreeStats]:
    """Compute statistics for every element in one bottom-up pass, so the cost is linear regardless of depth."""
    stats_by_node = {}
    for node in reversed([node for node in root.walk() if node.tag != TEXT_TAG]):
        stats_by_node[node] = stats = _SubtreeStats(
            node.tag == "h1", node.tag == "main"
        )
        for child in node.children:
            child_stats = stats_by_node.get(child) or _SubtreeStats(
                False, False, 1, len(child.text), child.link_chars
            )
            stats.has_h1 |= child_stats.has_h1
            stats.has_main |= child_stats.has_main
            stats.n_texts += child_stats.n_texts
            stats.chars += child_stats.chars
            stats.link_chars += child_stats.link_chars
    return stats_by_node


def remove_boilerplate(page: Node) -> None:
    """Remove link lists and elements whose markup or heading marks them as boilerplate, in place."""
    stats_by_node = _compute_subtree_stats(page)
    remaining_chars = stats_by_node[page].chars

    def is_boilerplate(node: Node) -> bool:
        stats = stats_by_node[node]
        if node.furniture:
            # Some sites wrap the whole page in a form, or in a class such as "has-sidebar".
            return not (
                node.tag in CONTAINER_TAGS
                and (
                    stats.has_main
                    or (stats.has_h1 and 2 * stats.chars > remaining_chars)
                )
            )
        # A single link counts as navigation in its own div, but as content in a paragraph or table cell.
        if len(node.children) < (1 if node.tag == "div" else 2) or node.tag in (
            "article",
            "main",
        ):
            return False
        if node.children[0].tag in HEADING_TAGS - {
            "h1"
        } and BOILERPLATE_TITLE_PATTERN.fullmatch(
            _join_texts(node.children[0].texts())
        ):
            return True
        return stats.link_chars > MAX_LINK_DENSITY * stats.chars and not (
            stats.has_h1 or stats.has_main
        )

    for node in page.walk():
        if removed := {
            child
            for child in node.children
            if child.tag != TEXT_TAG and is_boilerplate(child)
        }:
            node.children = [child for child in node.children if child not in removed]
            remaining_chars -= sum(stats_by_node[child].chars for child in removed)


def iter_text_containers(root: Node) -> Iterator[tuple[Node, Node]]:
    """Yield each text node with its enclosing article element, or else the innermost container with multiple text nodes."""
    stats_by_node = _compute_subtree_stats(root)
    stack = [(root, root)]
    while stack:
        node, container = stack.pop()
        if node.tag == TEXT_TAG:
            yield node, container
            continue
        if node.tag == "article" or (
            node.tag in CONTAINER_TAGS
            and container.tag != "article"
            and stats_by_node[node].n_texts > 1
        ):
            container = node
        stack += [(child, container) for child in reversed(node.children)]


def extract_article_text(
    page: Node, template: Set[tuple[int, int]], content_slot: int | None
) -> str:
    """Extract the article after boilerplate removal. ``template`` holds the (slot, digest) of each static text node."""
    content_root = _find_content_root(page)
    headlines = [
        text
        for node in content_root.walk()
        if node.tag == "h1"
        for text in node.texts()
    ]
    # If even the headline is static, the host's pages are duplicates of this article, so ignore the template.
    if (
        content_root.tag == "article"
        and headlines
        and all((text.slot, text.digest) in template for text in headlines)
    ):
        template = frozenset()
    candidates = [
        (text, container)
        for text, container in iter_text_containers(content_root)
        if (text.slot, text.digest) not in template
    ]
    texts = [text for text, _ in candidates]
    if content_root.tag == "article" or not texts:
        return _join_texts(texts)

    scores = Counter()
    for text, container in candidates:
        n_boosts = (container.slot == content_slot) + (container.tag == "article")
        scores[container] += (
            len(text.text) - text.link_chars
        ) * PREFERENCE_FACTOR**n_boosts
    body = {
        text
        for section in _get_matching_containers(
            max(scores, key=scores.get), content_root
        )
        for text in section.texts()
    }
    body_start = next(i for i, text in enumerate(texts) if text in body)
    # If the headline is outside the body, include it along with the text between the two.
    headline_set = set(headlines)
    start = (
        max(
            (i for i in range(body_start) if texts[i] in headline_set),
            default=body_start,
        )
        if body.isdisjoint(headline_set)
        else body_start
    )
    lead = [
        text
        for text in texts[start:body_start]
        if text in headline_set or not _is_link_heavy([text])
    ]
    return _join_texts(lead + [text for text in texts if text in body])


def _find_content_root(page: Node) -> Node:
    """Return the only article element, falling back to the main element and then the whole page."""
    main = next((node for node in page.walk() if node.tag == "main"), page)
    articles = [node for node in main.walk() if node.tag == "article"]
    return articles[0] if len(articles) == 1 else main


def _get_matching_containers(container: Node, content_root: Node) -> list[Node]:
    """Return the container and its matching siblings, since a body may span sections or elements of the same class."""
    if (
        container is content_root
        or container.tag == "article"
        or not (container.name or container.tag == "section")
    ):
        return [container]
    parent = next(node for node in content_root.walk() if container in node.children)
    return [
        node
        for node in parent.children
        if (node.tag, node.name) == (container.tag, container.name)
    ]


def _count_chars(texts: list[Node]) -> int:
    return sum(len(text.text) for text in texts)


def _is_link_heavy(texts: list[Node]) -> bool:
    return sum(text.link_chars for text in texts) > MAX_LINK_DENSITY * _count_chars(
        texts
    )


def _join_texts(texts: list[Node]) -> str:
    return "\n\n".join(text.text for text in texts)
