"""Parse HTML pages into element trees using the standard library's tokenizer."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def find(parent: Element, tag: str, css_class: str | None = None) -> list[Element]:
    elements = parent.findall(f".//{tag}")
    return [
        e
        for e in elements
        if css_class is None or css_class in e.get("class", "").split()
    ]


def anchors(parent: Element) -> list[Element]:
    return parent.findall(".//a[@href]")


def text(element: Element) -> str:
    return "".join(element.itertext())
