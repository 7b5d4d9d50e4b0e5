"""Parse an HTML page into text blocks and hashes of the element subtrees that contain them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from riskloom.llm.html_tokens import START, TEXT, tokenise_html

# HTML elements grouped by their role in extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title"
    " video".split()
)
CONTAINER_TAGS = frozenset(
    "aside center dialog div fieldset footer form header menu nav section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address article blockquote br caption dd details dl dt figcaption figure hgroup hr legend li main ol p pre"
        " summary table tbody td tfoot th thead tr ul".split()
    )
)
IGNORED_TAGS = frozenset(["html", "head", "body"])
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies share sidebar social sponsor sponsored subscribe".split()
)
# Class names with these prefixes describe the page (e.g. has-sidebar, tag-cookies) and do not mark boilerplate.
QUALIFIER_PREFIXES = frozenset("category has no tag with without".split())

_MAX_LINK_SHARE = 0.8
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Subtree(NamedTuple):
    """An element spanning blocks ``[first, end)``. ``is_box`` marks a container peripheral to the main text."""

    digest: int
    first: int
    end: int
    is_box: bool


class Page(NamedTuple):
    """A parsed page: its text blocks in order, a markup-based main-text flag per block, and its subtrees."""

    blocks: list[str]
    is_main: list[bool]
    subtrees: list[Subtree]


def read_page(html: str) -> Page:
    """Parse any text as HTML in one pass. Unclosed elements close with their parent; unmatched end tags are ignored."""
    parser = _PageParser()
    for token_type, content, attributes in tokenise_html(html):
        if token_type == TEXT:
            parser.add_text(content)
        elif token_type == START:
            parser.start_element(content, attributes)
        else:
            parser.end_element(content)
    return parser.page()


@lru_cache(maxsize=4096)
def _find_boilerplate_keywords(names: str) -> frozenset[str]:
    split_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for name in names.split()
    )
    return BOILERPLATE_KEYWORDS.intersection(
        word
        for words in split_names
        for word in words
        if words[0] not in QUALIFIER_PREFIXES
    )


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    depth: int = 0
    first: int = 0
    path: int = 0
    block: _Element | None = None
    article: _Element | None = None
    is_silent: bool = False
    is_furniture: bool = False
    is_header: bool = False
    wraps_title: bool = False
    children: list[int] = field(default_factory=list)


class _PageParser:
    """Parser that hashes subtrees bottom-up. A digest covers the tag path and child digests, but not attributes."""

    def __init__(self):
        self.current = _Element("")
        self.current.block = self.current
        self.elements: list[_Element] = []
        self.open: dict[str, list[_Element]] = defaultdict(list)
        self.pending: list[tuple[str, _Element, bool]] = []
        self.runs: list[list[tuple[str, _Element, bool]]] = []
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self.landmarks: set[tuple[str, bool]] = set()
        self.wrappers: list[tuple[_Element, int]] = []

    def start_element(self, tag: str, attrs: dict) -> None:
        if tag in BLOCK_TAGS and not self.current.is_silent:
            self._end_block()
        while (
            tag in BLOCK_TAGS
            and tag != "br"
            and self.current.block.tag in ("p", *IMPLIED_END_TAGS.get(tag, ()))
        ):
            self._close(self.current.block)
        if tag in VOID_TAGS or tag in IGNORED_TAGS:
            return
        parent = self.current
        element = _Element(
            tag,
            parent,
            parent.depth + 1,
            len(self.blocks),
            parent.path,
            parent.block,
            parent.article,
        )
        if tag in BLOCK_TAGS:
            element.block, element.path = element, xxh3_64_intdigest(
                tag.encode(), parent.path
            )
        self._classify(element, attrs)
        self.current = element
        self.elements.append(element)
        self.open[tag].append(element)

    def end_element(self, tag: str) -> None:
        if not self.open[tag]:
            return
        element = self.open[tag][-1]
        if (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or element.depth > self.current.block.depth
        ):
            self._close(element)

    def add_text(self, data: str) -> None:
        if not self.current.is_silent:
            self.pending.append((data, self.current, bool(self.open["a"])))

    def _classify(self, element: _Element, attrs: dict) -> None:
        tag, role = element.tag, attrs.get("role")
        is_hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        element.is_silent = (
            element.parent.is_silent or tag in NON_TEXT_TAGS or is_hidden
        )
        # Ignore heading ids, which are usually generated from the heading text.
        names = f"{attrs.get('class') or ''} {attrs.get('id') or '' if tag not in HEADING_TAGS else ''}"
        keywords = (
            ()
            if self.open["pre"] or self.open["code"]
            else _find_boilerplate_keywords(names)
        )
        is_nested_article = tag == "article" and bool(self.open["article"])
        element.is_furniture = (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or is_nested_article
            or bool(keywords)
        )
        element.is_header = tag == "header" or "header" in keywords
        is_main = tag == "main" or role == "main"
        if is_main or tag == "article":
            element.article = element
        if is_main or tag == "h1":
            self._mark_wrappers(element)

    def _mark_wrappers(self, landmark: _Element) -> None:
        """Clear the boilerplate flag on ancestors of the main element or titled article, regardless of their names.

        If the page has neither, the same applies to ancestors of the title that contain most of the page's text.
        """
        landmark_key = (landmark.tag, landmark.article is None)
        if landmark_key in self.landmarks:
            return
        self.landmarks.add(landmark_key)
        element = landmark.article or landmark
        while element is not None:
            element.wraps_title = True
            element.is_furniture &= landmark.article is None
            element = element.parent

    def _end_block(self) -> None:
        if not self.pending:
            return
        runs, self.pending = self.pending, []
        if text := " ".join("".join([data for data, _, _ in runs]).split()):
            self.runs.append(runs)
            self.blocks.append(text)
            self.current.block.children.append(
                self._record(self.current.block, text, len(self.blocks) - 1)
            )

    def _close(self, target: _Element) -> None:
        while self.current.depth >= target.depth:
            element = self.current
            if element.block is element and not element.is_silent:
                self._end_block()
                if len(element.children) > 1 or (
                    element.children and element.tag in CONTAINER_TAGS
                ):
                    element.children = [
                        self._record(element, str(element.children), element.first)
                    ]
                element.parent.block.children += element.children
            if element.wraps_title:
                self.wrappers.append((element, len(self.blocks)))
            self.open[element.tag].pop()
            self.current = element.parent

    def _record(self, element: _Element, content: str, first_block: int) -> int:
        digest = xxh3_64_intdigest(content.encode(), element.path) - 2**63
        self.subtrees.append(
            Subtree(
                digest, first_block, len(self.blocks), element.tag in CONTAINER_TAGS
            )
        )
        return digest

    def page(self) -> Page:
        """Close any open elements, classify each block from its markup, and return the parsed page."""
        while self.current.parent is not None:
            self._close(self.current)
        self._end_block()
        excluded = self._excluded()
        ranks = [
            self._rank(block_index, runs, excluded)
            for block_index, runs in enumerate(self.runs)
        ]
        max_rank = max([1, *ranks])
        is_main = [rank == max_rank for rank in ranks]
        offsets = [
            0,
            *accumulate(
                len(text) * is_main_block
                for text, is_main_block in zip(self.blocks, is_main)
            ),
        ]
        subtrees = [
            (
                tree._replace(is_box=False)
                if tree.is_box
                and 2 * (offsets[tree.end] - offsets[tree.first]) > offsets[-1]
                else tree
            )
            for tree in self.subtrees
        ]
        return Page(self.blocks, is_main, subtrees)

    def _excluded(self) -> set[_Element]:
        """Return boilerplate elements and their descendants, except for headings in an article's own header."""
        offsets = [0, *accumulate(map(len, self.blocks))]
        for element, end in self.wrappers:
            is_page_wrapper = (
                end - element.first > 1
                and 2 * (offsets[end] - offsets[element.first]) > offsets[-1]
            )
            element.is_furniture &= element.is_header or not is_page_wrapper
        excluded, in_article_header = set(), set()
        for element in self.elements:
            starts_header = (
                element.is_header
                and element.article is not None
                and element.parent not in excluded
            )
            if starts_header or element.parent in in_article_header:
                in_article_header.add(element)
            is_title = element.tag in HEADING_TAGS and element in in_article_header
            if (element.is_furniture or element.parent in excluded) and not is_title:
                excluded.add(element)
        return excluded

    def _rank(self, block_index: int, runs: list, excluded: set) -> int:
        """Rank a block: 0 for boilerplate or link lists, 1 for unmarked text, 2 in the main element, 3 in an article."""
        included_runs = [run for run in runs if run[1] not in excluded]
        if len(included_runs) < len(runs):
            text = " ".join("".join([data for data, _, _ in included_runs]).split())
            if not text:
                return 0
            self.blocks[block_index] = text
        article = included_runs[0][1].article
        if article is not None:
            return 3 if article.tag == "article" else 2
        alnum_counts = [
            (sum(map(str.isalnum, data)), is_link) for data, _, is_link in included_runs
        ]
        return int(
            sum(n for n, is_link in alnum_counts if is_link)
            <= _MAX_LINK_SHARE * sum(n for n, _ in alnum_counts)
        )
