"""A minimal HTML parser for selecting elements and extracting their text.

Stored pages aren't XML, so Spark's `xpath` can't parse them. An end tag closes the nearest open
element of that name and its open descendants. Unmatched end tags are ignored, and unclosed
elements extend to the end of the page. Comments, scripts and styles are skipped.
"""

import re
from collections import defaultdict
from html import unescape
from html.entities import html5

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "wbr",
}
_SELF_CLOSING = {"/", " /", '"/', "'/"}

_MARKUP = re.compile(
    r"""<(?:
        (?!(?i:script|style)[\s/>])
        (/?[a-zA-Z][^\s/>]*+)                            # a tag's name,
        ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>    # its attributes,
        (?:(?<!/>)([^<]*+)</\1>)?                        # and its text, if that is all it holds
      | !--.*?(?:-->|\Z)
      | (?i:script[\s/>].*?(?:</script\s*>|\Z))
      | (?i:style[\s/>].*?(?:</style\s*>|\Z))
      | [!?/][^>]*+>?                                    # a declaration
      | [a-zA-Z].*                                       # a tag cut off by the end of the page
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHAR_REFERENCE = re.compile(r"&(#?[a-zA-Z0-9]+[;=]?)")


def _decode_attribute_reference(reference: re.Match) -> str:
    """Decode a character reference. Like a browser, keep URL parameters `&region=7`, `&copy=1`."""
    name = reference[1]
    return unescape(reference[0]) if name[0] == "#" or name in html5 else reference[0]


class Page:
    """A parsed HTML page. Elements are identified by their start tag's index in document order."""

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        self._html = html
        self._tags = [tag and tag.lower() for tag in parts[1::4]]
        self._attributes = parts[2::4]
        self._only_text = parts[3::4]
        self._text_after = parts[4::4]
        self._ends = self._find_ends()

    def _find_ends(self) -> list[int]:
        tags = self._tags
        ends = list(range(len(tags)))
        open_elements, open_counts = [], defaultdict(int)
        for position in [
            i for i, text in enumerate(self._only_text) if text is None and tags[i]
        ]:
            tag = tags[position]
            if tag[0] == "/":
                name, closed_tag = tag[1:], None
                while closed_tag != name and open_counts[name]:
                    element = open_elements.pop()
                    ends[element], closed_tag = position, tags[element]
                    open_counts[closed_tag] -= 1
            elif (
                tag not in _VOID_TAGS
                and self._attributes[position][-2:] not in _SELF_CLOSING
            ):
                ends[position] = len(tags)
                open_elements.append(position)
                open_counts[tag] += 1
        return ends

    def select(self, selector: str, root: int | None = None) -> list[int]:
        """Return matching descendants of `root`, or of the whole page, in document order."""
        name, _, classes = selector.partition(".")
        tags = self._tags
        search_range = (
            range(len(tags)) if root is None else range(root + 1, self._ends[root])
        )
        matches = [element for element in search_range if tags[element] == name]
        if not classes:
            return matches
        if " " in classes:
            return [
                element
                for element in matches
                if self.classes(element) == classes.split()
            ]
        return [element for element in matches if classes in self.classes(element)]

    def first_link(self, root: int, plain: bool = False) -> tuple[int, str] | None:
        """Return the first descendant link as (anchor, href). `plain` skips anchors with a class."""
        for anchor in self.select("a", root):
            href = self.attribute(anchor, "href")
            if href is not None and not (plain and self.classes(anchor)):
                return anchor, href
        return None

    def attribute(self, element: int, name: str) -> str | None:
        for key, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(self._attributes[element])
        ):
            if key.lower() == name:
                return _CHAR_REFERENCE.sub(
                    _decode_attribute_reference,
                    double_quoted or single_quoted or unquoted,
                )
        return None

    def classes(self, element: int) -> list[str]:
        return (self.attribute(element, "class") or "").split()

    def text(self, element: int) -> str:
        """Return all text inside the element, concatenated without separators or trimming."""
        end = self._ends[element]
        if end == element:
            return unescape(self._only_text[element] or "")
        pairs = zip(self._only_text[element:end], self._text_after[element:end])
        return "".join([unescape(text) for pair in pairs for text in pair if text])

    def elements_before(self, marker: str) -> int:
        """Return the exclusive index bound of elements before the first `marker`, or 0 if absent."""
        offset = self._html.find(marker)
        starts = (match.start() for match in _MARKUP.finditer(self._html))
        return next(
            (i for i, start in enumerate(starts) if start >= offset), len(self._tags)
        )
