"""An HTML tokenizer that runs in linear time, even on malformed input.

The standard library's parser takes quadratic time on unclosed tags and raises on very long numeric character
references, so a single crawled page could stall or fail an entire job.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

# Matches a tag, comment or declaration. An unterminated one consumes the rest of the page, which avoids rescanning.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?
           | !-- (?: -?> | .*?(?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)

# Start and end tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style")
}

# Eight digits are enough to detect an out-of-range code point.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[str, str, dict[str, str] | None]]:
    """Yield ``(START, tag, attributes)``, ``(END, tag, None)`` and ``(TEXT, decoded text, None)`` in document order.

    Tag and attribute names are lowercased. Comments, declarations and script and style content are skipped.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(html[pos : match.start()]), None
        (closing_slash, tag, attributes), pos = match.groups(), match.end()
        if closing_slash:
            yield END, tag.lower(), None
        elif tag:
            tag = tag.lower()
            is_self_closing = attributes.endswith("/")
            yield START, tag, _parse_attributes(attributes)
            if tag in _RAW_TEXT_TAG_PATTERNS:
                pos = _find_raw_text_end(html, pos, tag, is_self_closing)
            if is_self_closing:
                yield END, tag, None
    if pos < len(html):
        yield TEXT, _decode_entities(html[pos:]), None


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(raw_attributes)
    return {
        name.lower(): _decode_entities(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _decode_entities(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _find_raw_text_end(html: str, start: int, tag: str, is_self_closing: bool) -> int:
    """Return the end offset of script or style content. ``<script/>`` is empty unless an unmatched end tag follows."""
    for match in _RAW_TEXT_TAG_PATTERNS[tag].finditer(html, start):
        if match[1]:
            return match.start()
        if is_self_closing:
            break
    return start if is_self_closing else len(html)
