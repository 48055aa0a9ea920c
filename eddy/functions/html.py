"""Paragraph text of an HTML page, following the HTML5 rules for ``<p>`` elements.

Pages are often malformed: unclosed ``<p>``, ``<p>`` inside scripts, stray ``</p>``.
This small helper tracks just enough of the HTML5 tree-construction rules to find
every ``p`` element and its text content:

* a ``p`` is closed by ``</p>``, by the start of another ``p`` or of a block-level
  element (div, ul, li, h1-h6, footer, table, ...), by the end tag of a block-level
  element that contains it, and by the end of the body; a ``p`` in a button or a table
  cell leaves the one around it open;
* a stray ``</p>`` with no open ``p`` creates an empty paragraph;
* text in scripts, styles and comments never counts, and a template's content is not part
  of the page;
* the content of ``textarea``, ``title``, ``iframe`` and the like is text without tags;
* character references (``&amp;``, ``&#39;``, named or numeric) are decoded.

Paragraphs are joined with one space and every ASCII white-space character becomes
a space.  It runs inside a Python UDF, one page per row.
"""

from __future__ import annotations

from html import unescape
from html.parser import HTMLParser

# Start tags that close an open p element ("close a p element" in the HTML5 spec).
P_CLOSING_START_TAGS = frozenset("""
address article aside blockquote center details dialog dir div dl dd dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu
nav ol p plaintext pre search section summary table ul xmp
""".split())

# Elements whose content is never text of the page.
NON_TEXT_ELEMENTS = frozenset("script style template".split())

# Elements that hold text only: tags inside them are text.  In the second group, character
# references are decoded.
RAW_TEXT_ELEMENTS = ("script", "style", "iframe", "noembed", "noframes", "xmp")
ESCAPABLE_TEXT_ELEMENTS = ("textarea", "title")

# Formatting elements: their end tag leaves a paragraph opened inside them open.
FORMATTING_ELEMENTS = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Elements that hide an outer paragraph from the tags inside them ("button scope").
SCOPE_ELEMENTS = frozenset("applet button caption html marquee object table td template th".split())

# Void elements never get an end tag and hold no text.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# End tags that end the body and so any open paragraph.
BODY_END_TAGS = frozenset(("body", "html"))

_WHITESPACE = str.maketrans({"\t": " ", "\n": " ", "\r": " ", "\f": " "})


class _ParagraphParser(HTMLParser):
    """Keeps the open elements, each with the number of its paragraph if it is a ``p``."""

    CDATA_CONTENT_ELEMENTS = RAW_TEXT_ELEMENTS + ESCAPABLE_TEXT_ELEMENTS

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paragraphs: list[list[str]] = []     # in the order in which they open
        self.stack: list[tuple[str, int | None]] = []

    def _pop_to(self, tag):
        while self.stack and self.stack.pop()[0] != tag:
            pass

    def _close_p(self) -> bool:
        for tag, _ in reversed(self.stack):
            if tag == "p":
                self._pop_to("p")
                return True
            if tag in SCOPE_ELEMENTS:
                break
        return False

    def handle_starttag(self, tag, attrs):
        if tag in P_CLOSING_START_TAGS:
            self._close_p()
        if tag in VOID_ELEMENTS:
            return
        counts = tag == "p" and self._open_paragraph()
        self.stack.append((tag, len(self.paragraphs) - 1 if counts else None))

    def _open_paragraph(self) -> bool:
        """Begin a paragraph, unless a template is open."""
        outside = all(tag != "template" for tag, _ in self.stack)
        if outside:
            self.paragraphs.append([])
        return outside

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)          # the slash means nothing in HTML
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag == "p":
            if not self._close_p():
                self._open_paragraph()            # stray </p> makes an empty paragraph
            return
        if tag in BODY_END_TAGS:
            self.stack.clear()
            return
        at = next((i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i][0] == tag), None)
        if at is None:
            return                                # unmatched end tag: ignored
        holds_block = any(t in P_CLOSING_START_TAGS or t in SCOPE_ELEMENTS for t, _ in self.stack[at + 1:])
        if tag in FORMATTING_ELEMENTS:
            del self.stack[at]
        elif not holds_block or tag in P_CLOSING_START_TAGS or tag in SCOPE_ELEMENTS:
            del self.stack[at:]

    def handle_data(self, data):
        if self.cdata_elem in ESCAPABLE_TEXT_ELEMENTS:
            data = unescape(data)
        if not any(tag in NON_TEXT_ELEMENTS for tag, _ in self.stack):
            for _, number in self.stack:
                if number is not None:
                    self.paragraphs[number].append(data)


def paragraph_text(html: str | None) -> str | None:
    """Space-joined text of every ``p`` element, white space turned into spaces."""
    if html is None:
        return None
    parser = _ParagraphParser()
    parser.feed(html)
    parser.close()
    if parser.cdata_elem and parser.rawdata:      # a text element that never ends
        parser.handle_data(parser.rawdata)
    return " ".join("".join(parts) for parts in parser.paragraphs).translate(_WHITESPACE)
