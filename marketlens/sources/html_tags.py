"""A scanner for the tags and texts of an HTML page that reads each character once.

Broken markup costs no more time than good markup: a tag, comment or quoted value that never
ends takes the rest of the page with it, as the HTML standard has it, and nothing is read again.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.entities import html5

from pyspark import cloudpickle

# Tasks receive the scanner by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_NAME = re.compile(r"[a-zA-Z][^\t\n\r\f />]*")
#: Space and slashes before an attribute, its name, and the equals sign before a value.
_ATTRIBUTE = re.compile(r"([\t\n\r\f /]*)(?:([^\t\n\r\f />][^\t\n\r\f />=]*)(?:[\t\n\r\f ]*(=)[\t\n\r\f ]*)?)?")
_PLAIN_VALUE = re.compile(r"[^\t\n\r\f >]*")
_COMMENT_END = re.compile(r"--!?>")
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*(?:;|(?![a-zA-Z0-9=])))")
#: Elements whose content is text up to their end tag; only the latter have character references.
_RAW, _ESCAPABLE = ("script", "style"), ("textarea", "title")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\t\n\r\f />])", re.IGNORECASE) for tag in _RAW + _ESCAPABLE}


def _attribute_value(text: str) -> str:
    """Decode references; a name without a semicolon must stand alone, so that queries in links survive."""
    def decoded(found: re.Match) -> str:
        reference = found[0]
        known = reference[1] == "#" or reference.endswith(";") or reference[1:] in html5
        return unescape(reference) if known else reference
    return _REFERENCE.sub(decoded, text) if "&" in text else text


class TagScanner:
    """Hands the parts of a page to the ``handle_`` methods, in order.

    Tag and attribute names come in lower case, attributes as (name, value) pairs with None for a
    missing value, and texts with their character references decoded.
    """

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        raise NotImplementedError

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        raise NotImplementedError

    def handle_data(self, data: str) -> None:
        raise NotImplementedError

    def feed(self, page: str) -> None:
        """Scan a whole page."""
        at = 0
        while at < len(page):
            found = _MARKUP.search(page, at)
            start = found.start() if found else len(page)
            if start > at:
                self.handle_data(unescape(page[at:start]))
            at = self._after_markup(page, start) if found else start

    def _after_markup(self, page: str, at: int) -> int:
        """Handle the markup at a place and return the place after it."""
        kind = page[at + 1]
        if kind in "!?":
            return _after_comment(page, at)
        closing = kind == "/"
        name = _NAME.match(page, at + 1 + closing)
        if name is None:
            if at + 2 == len(page):
                self.handle_data("</")
            return _after(page, ">", at + 2)
        attrs, after, empty = _attributes(page, name.end())
        if attrs is None:
            return after
        tag = name[0].lower()
        if closing:
            self.handle_endtag(tag)
        elif empty:
            self.handle_startendtag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            if tag in _RAW_END:
                end = _RAW_END[tag].search(page, after)
                text = page[after:end.start() if end else len(page)]
                after += len(text)
                if text:
                    self.handle_data(unescape(text) if tag in _ESCAPABLE else text)
        return after


def _after(page: str, mark: str, at: int) -> int:
    found = page.find(mark, at)
    return len(page) if found < 0 else found + len(mark)


def _after_comment(page: str, at: int) -> int:
    """The place after a comment, declaration or instruction."""
    if not page.startswith("<!--", at):
        return _after(page, ">", at + 2)
    for short in (">", "->"):
        if page.startswith(short, at + 4):
            return at + 4 + len(short)
    end = _COMMENT_END.search(page, at + 4)
    return end.end() if end else len(page)


def _attributes(page: str, at: int) -> tuple[list[tuple[str, str | None]] | None, int, bool]:
    """Attributes of a tag (None if it never ends), the place after it, and whether it closes itself."""
    attrs: list[tuple[str, str | None]] = []
    while True:
        found = _ATTRIBUTE.match(page, at)
        at = found.end()
        if at == len(page):
            return None, at, False
        gap, name, equals = found.groups()
        if name is None:
            return attrs, at + 1, gap.endswith("/")
        value = None
        if equals:
            quote = page[at]
            if quote in "\"'":
                end = page.find(quote, at + 1)
                if end < 0:
                    return None, len(page), False
                value, at = page[at + 1:end], end + 1
            else:
                value = _PLAIN_VALUE.match(page, at)[0]
                at += len(value)
            value = _attribute_value(value)
        attrs.append((name.lower(), value))
