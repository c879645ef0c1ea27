"""Parse HTML into a tree of block elements with text leaves, and align two such trees."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import xxhash

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML element categories: void elements, elements with no visible text, and block-level elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# The open elements that each start tag implicitly closes, checked outwards from the innermost block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)
# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
# Combined with one of these words, "header" marks the article's headline rather than boilerplate.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Only models are truncated to this depth. Page trees keep their deeper nodes, whose slots are derived from their path.
MAX_MODEL_DEPTH = 128
# A model keeps the first and last N siblings with the same tag; a page's remaining siblings share a slot.
MAX_MODEL_SIBLINGS = 12
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text node if the tag is ``TEXT_TAG``. ``slot`` is its position in the host's template."""

    tag: str
    name: str = ""
    digest: int = 0
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    furniture: bool = False
    slot: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def texts(self) -> list[Node]:
        """Return the text nodes of this subtree in document order."""
        return [node for node in self.walk() if node.tag == TEXT_TAG]


def hash_text(text: str) -> int:
    """Return a hash that fits in a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def parse(html: str) -> Node:
    """Parse HTML into a tree, tolerating malformed markup. Decodes character references and collapses whitespace."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_block()
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body")
        # Stack of open elements: (tag, block that receives its text, text is ignored, text is in a link,
        # depth of the innermost visible block, depth of the innermost element that scopes implied end tags).
        self._open: list[tuple[str, Node, bool, bool, int, int]] = [
            ("", self.root, False, False, 0, 0)
        ]
        # Index the depths of open elements by tag to avoid scanning the whole stack.
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr" or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self._run.append(" ")
                self._after_break = True
            return
        class_name, markers, hidden = _parse_attributes(
            tuple(attr for attr in attrs if attr[0] != "href")
        )
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_implied(tag)
        _, block, ignored, in_link, block_depth, scope_depth = self._open[-1]
        ignored = (
            ignored
            or hidden
            or tag in NON_CONTENT_TAGS
            or (bool(markers) and not is_block and not self._inside("pre", "code"))
        )
        depth = len(self._open)
        if is_block and not ignored:
            self.end_block()
            markers |= BOILERPLATE_TAGS & {tag}
            # An article's own header contains its headline, so it is not boilerplate.
            is_boilerplate = bool(markers) and not (
                markers == {"header"}
                and (tag in HEADING_TAGS or self._inside("article", "main"))
            )
            block.children.append(
                block := Node(tag, class_name, furniture=is_boilerplate)
            )
            block_depth = depth
        in_link = in_link or (tag == "a" and any(key == "href" for key, _ in attrs))
        self._open.append(
            (
                tag,
                block,
                ignored,
                in_link,
                block_depth,
                depth if is_block or tag in NON_CONTENT_TAGS else scope_depth,
            )
        )
        self._depths[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        depth = (
            max(map(self._innermost, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._innermost(tag)
        )
        # An inline end tag cannot close an element outside the current visible block.
        if depth > (0 if tag in BLOCK_TAGS else self._open[-1][4]):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        _, _, ignored, in_link, _, _ = self._open[-1]
        if not ignored:
            self._run.append(data)
            self._link_chars += len(data.strip()) if in_link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat anything starting with ``<![`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._open[-1][1].children.append(
                    Node(TEXT_TAG, "", hash_text(text), [], text, self._link_chars)
                )
            self._run, self._link_chars, self._after_break = [], 0, False

    def _innermost(self, tag: str) -> int:
        return depths[-1] if (depths := self._depths.get(tag)) else 0

    def _inside(self, *tags: str) -> bool:
        return any(map(self._depths.get, tags))

    def _end_implied(self, tag: str) -> None:
        while depth := self._open[-1][5]:
            open_tag = self._open[depth][0]
            if open_tag != "p" and open_tag not in IMPLIED_END_TAGS.get(tag, ()):
                return
            self._close(depth)

    def _close(self, depth: int) -> None:
        if self._open[-1][1] is not self._open[depth - 1][1]:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()


@lru_cache(maxsize=4096)
def _parse_attributes(
    attrs: tuple[tuple[str, str | None], ...],
) -> tuple[str, frozenset[str], bool]:
    """Return an element's class name without digits, its boilerplate markers, and whether it is hidden."""
    attr_values = {key: value or "" for key, value in attrs}
    words = {
        word.lower()
        for key in ("class", "id", "role")
        for word in _NAME_WORD.findall(attr_values.get(key, ""))
    }
    hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    markers = BOILERPLATE_WORDS & (
        words - {"header"} if words & ARTICLE_WORDS else words
    )
    return " ".join(_NAME_WORD.findall(attr_values.get("class", ""))), markers, hidden


def to_model(root: Node) -> str:
    """Serialise a tree to JSON, replacing text with digests and limiting depth and the number of same-tag siblings."""

    def prune(node: Node, depth: int) -> list:
        seen = Counter()
        remaining = Counter(child.tag for child in node.children)
        children = []
        for child in node.children if depth < MAX_MODEL_DEPTH else ():
            remaining[child.tag] -= 1
            if min(seen[child.tag], remaining[child.tag]) < MAX_MODEL_SIBLINGS:
                children.append(prune(child, depth + 1))
            seen[child.tag] += 1
        return [node.tag, node.name, node.digest, children]

    return json.dumps(prune(root, 0), separators=(",", ":"))


@lru_cache(maxsize=1024)
def from_model(model: str) -> Node:
    """Deserialise the output of :func:`to_model` and assign sequential slots to its nodes."""

    def build_node(tag: str, name: str, digest: int, children: list) -> Node:
        return Node(tag, name, digest, [build_node(*child) for child in children])

    root = build_node(*json.loads(model))
    for slot, node in enumerate(root.walk()):
        node.slot = slot
    return root


def align(page: Node, model: Node) -> None:
    """Assign each page node the slot of its match in the model, or else a hash of its parent slot, tag and class."""
    stack = [(page, model.slot, simple_tree_matching(page, model)[1])]
    while stack:
        node, slot, matches = stack.pop()
        node.slot = slot
        matches_by_child = {
            child: (child, model_node.slot, child_matches)
            for child, model_node, child_matches in matches
        }
        for child in node.children:
            stack.append(
                matches_by_child.get(child)
                or (child, hash_text(f"{slot}/{child.tag}.{child.name}"), ())
            )


def simple_tree_matching(node: Node, other: Node) -> tuple[int, tuple]:
    """Find the best top-down, order-preserving matching of two trees with the same root tag (Yang, 1991).

    Each matched pair scores 1, plus 1 if the class or text is the same. Returns the total score and the matches of the
    root's children, each as (child, matching node in ``other``, nested matches).
    """
    row = [(0, ())] * (len(other.children) + 1)
    for child in node.children if other.children else ():
        prev_row, row = row, [row[0]]
        for i, other_child in enumerate(other.children):
            best = prev_row[i + 1] if prev_row[i + 1][0] > row[i][0] else row[i]
            if child.tag == other_child.tag:
                score, child_matches = simple_tree_matching(child, other_child)
                if prev_row[i][0] + score > best[0]:
                    best = prev_row[i][0] + score, (
                        *prev_row[i][1],
                        (child, other_child, child_matches),
                    )
            row.append(best)
    same_class_or_text = (node.name and node.name == other.name) or (
        node.tag == TEXT_TAG and node.digest == other.digest
    )
    return row[-1][0] + 1 + bool(same_class_or_text), row[-1][1]
