"""An element tree built with the standard library's HTML parser."""

from html.parser import HTMLParser

VOID_TAGS = {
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
    "source",
    "wbr",
}


class Element:
    def __init__(self, name, attributes=()):
        self.name = name
        self.attributes = {key: value or "" for key, value in reversed(attributes)}
        self.classes = self.attributes.get("class", "").split()
        self.content = []

    def __getitem__(self, attribute):
        return self.attributes.get(attribute)

    @property
    def children(self):
        return [node for node in self.content if isinstance(node, Element)]

    @property
    def text(self):
        return "".join(
            node if isinstance(node, str) else node.text for node in self.content
        )

    def each(self, name, has=None, exactly=None, **attributes):
        matches = []
        for child in self.children:
            if (
                child.name == name
                and (has is None or has in child.classes)
                and (exactly is None or exactly.split() == child.classes)
                and all(child[key] == value for key, value in attributes.items())
            ):
                matches.append(child)
            matches += child.each(name, has, exactly, **attributes)
        return matches

    def one(self, name, index=0, **filters):
        matches = self.each(name, **filters)
        return matches[index] if -len(matches) <= index < len(matches) else NULL_ELEMENT


class _NullElement(Element):
    text = None

    def __bool__(self):
        return False


NULL_ELEMENT = _NullElement(None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("")]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs)
        self.open[-1].content.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].name not in ("script", "style"):
            self.open[-1].content.append(data)


def parse(markup):
    builder = _TreeBuilder()
    builder.feed(markup)
    builder.close()
    return builder.open[0]
