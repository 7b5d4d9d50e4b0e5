"""Tokenise HTML into tags and text in linear time, even for malformed input.

The standard library parser rescans to the end of the page for every unterminated tag, so a single malformed page
can stall a task for hours. Like a browser, this tokeniser consumes an unterminated tag or comment only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?  # a tag
        | !-- (?: -?> | .*?(?:--!?>|\Z) )                                           # a comment
        | [!?/] [^>]* >?                                                            # a doctype or the like
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+|/\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in ("iframe", "noembed", "noframes", "script", "style", "textarea", "title")
}
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def tokenise_html(html: str) -> Iterator[tuple[int, str, dict[str, str] | None]]:
    """Yield ``(TEXT, decoded text, None)``, ``(START, tag, attributes)`` and ``(END, tag, None)`` in page order.

    Tag and attribute names are lowercased. Comments and raw text content (scripts, styles, etc.) are skipped.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(html[pos : match.start()]), None
        (closing_slash, tag, raw_attrs), pos = match.groups(""), match.end()
        tag = tag.lower()
        if closing_slash:
            yield END, tag, None
        elif tag:
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            is_self_closing = attributes.pop("/", None) is not None
            yield START, tag, attributes
            if is_self_closing:
                yield END, tag, None
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield TEXT, _decode_entities(html[pos:]), None


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits. Truncate to eight, which already exceeds the Unicode range.
    return unescape(
        _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )
