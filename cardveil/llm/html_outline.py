"""Parse an HTML page into text blocks and subtree hashes, using its markup to identify boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

from cardveil.llm.html_scan import END, START, tokenize_html

# Tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Class, id and role keywords that mark boilerplate, unless the name also has a layout word (e.g. "has-sidebar").
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "body": ("head",)}

# A higher priority is a stronger signal that the element contains the page's main content.
_CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    zone: int = 0
    is_furniture: bool = False
    is_unseen: bool = False
    # The nearest block-level ancestor or self. The next two fields track a block-level element's contents so far.
    holder: "_Element | None" = None
    first_block: int = 0
    child_hashes: list[int] = field(default_factory=list)


def outline(html: str) -> dict[str, list]:
    """Return a page's ``blocks`` in document order and the ``subtrees`` that contain text.

    Each block is its text, or None if the markup places it outside the article. Each subtree is a tuple of its hash
    and its first and last block index. The hash covers tags, order and text, but not attributes, which often vary
    between pages with the same template. Its low bit is set for prose (only paragraphs and headings) in any location.
    """
    parser = _OutlineParser()
    for token_type, value, attributes in tokenize_html(html):
        if token_type == START:
            parser.start_tag(value, attributes)
        elif token_type == END:
            parser.end_tag(value)
        else:
            parser.add_text(value)
    parser.close()
    return {"blocks": parser.article_blocks(), "subtrees": parser.subtrees}


def _subtree_hash(content: str, is_prose: bool) -> int:
    return xxh64_intdigest(content.encode()) >> 2 << 1 | is_prose


class _OutlineParser:
    def __init__(self):
        self._top = self._root = _Element("")
        self._root.holder = self._root
        self._open: Counter[str] = Counter()
        self._holders: list[_Element] = []
        self._pieces: list[str] = []
        self._linked_length = 0
        self._blocks: list[tuple[str, _Element, bool]] = []
        self._has_headline = False
        self.subtrees: list[tuple[int, int, int]] = []

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._top.is_unseen:
                self._end_block()
            return
        is_boilerplate = self._is_furniture(tag, attributes)
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if self._top.is_unseen or is_hidden or tag in _INLINE_TAGS:
            is_hidden = self._top.is_unseen or is_hidden or is_boilerplate
            self._top = _Element(
                tag, self._top, is_unseen=is_hidden, holder=self._top.holder
            )
        else:
            self._start_holder(
                tag,
                _CONTENT_TAG_PRIORITY.get(tag)
                or _CONTENT_TAG_PRIORITY.get(attributes.get("role"), 0),
                is_boilerplate,
            )
        self._open[tag] += 1

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        markers = {tag} & _BOILERPLATE_TAGS
        if (
            attributes
            and tag not in ("html", "body")
            and not self._open["pre"]
            and not self._open["code"]
        ):
            for name in " ".join(
                attributes.get(key, "") for key in ("class", "id", "role")
            ).split():
                words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
                if not words & _LAYOUT_WORDS:
                    markers |= words & _BOILERPLATE_NAMES
        # A header inside an article contains its headline, so it is not boilerplate.
        return bool(markers - {"header"} if self._open["article"] else markers)

    def _start_holder(self, tag: str, priority: int, is_boilerplate: bool) -> None:
        while (
            open_tag := self._top.holder.tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.end_tag(open_tag)
        self._end_block()
        priority = max(priority, self._top.holder.zone)
        self._top = element = _Element(
            tag, self._top, priority, is_boilerplate, first_block=len(self._blocks)
        )
        element.holder = element
        self._holders.append(element)
        if tag == "h1" and priority and not self._has_headline:
            # An ancestor of the headline is never boilerplate, even if it is a form or is named like a sidebar.
            self._has_headline = True
            while element := element.parent:
                element.is_furniture = False

    def end_tag(self, tag: str) -> None:
        if not self._open[tag]:
            if tag == "p" and not self._top.is_unseen:
                self._end_block()
            return
        while self._end_element() != tag:
            pass

    def add_text(self, data: str) -> None:
        if not self._top.is_unseen:
            self._pieces.append(data)
            if self._open["a"]:
                self._linked_length += len(data.strip())

    def close(self) -> None:
        while self._top is not self._root:
            self._end_element()
        self._end_block()

    def _end_element(self) -> str:
        element = self._top
        if element.holder is element:
            self._end_block()
            if element.child_hashes:
                digest = _subtree_hash(
                    f"{element.tag}{element.child_hashes}",
                    all(h % 2 for h in element.child_hashes),
                )
                element.parent.holder.child_hashes.append(digest)
                # Skip single-child wrappers: they span the same blocks and repeat only where the child does.
                if len(element.child_hashes) > 1:
                    self.subtrees.append(
                        (digest, element.first_block, len(self._blocks) - 1)
                    )
        self._top = element.parent
        self._open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            container = self._top.holder
            block_idx = len(self._blocks)
            is_prose = container.tag in _PROSE_TAGS
            # Salt the hash so that an article's list item does not match a menu item with the same text.
            salt = " within" if container.zone and not is_prose else ""
            digest = _subtree_hash(f"{container.tag}{salt}>{text}", is_prose)
            container.child_hashes.append(digest)
            self.subtrees.append((digest, block_idx, block_idx))
            self._blocks.append((text, container, 2 * self._linked_length > len(text)))
        self._pieces, self._linked_length = [], 0

    def article_blocks(self) -> list[str | None]:
        """Return the text of non-boilerplate blocks with the highest content priority, and None for the rest.

        On pages with no main or article region, blocks that are mostly links are also None.
        """
        for element in self._holders:
            element.is_furniture |= element.parent.holder.is_furniture
        max_priority = max(
            (
                container.zone
                for _, container, _ in self._blocks
                if not container.is_furniture
            ),
            default=0,
        )
        return [
            (
                None
                if container.is_furniture
                or container.zone < max_priority
                or (is_mostly_links and not max_priority)
                else text
            )
            for text, container, is_mostly_links in self._blocks
        ]
