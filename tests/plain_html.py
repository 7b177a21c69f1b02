"""Reference implementation of the text extraction rules, using the standard HTML parser."""

from html.parser import HTMLParser

BLOCK_TAGS = set(
    "article aside div footer h1 h2 hr li main nav p pre section ul".split()
)
VOID_TAGS = set("br hr img meta".split())


class Node:
    def __init__(self, name, parent):
        self.name = name
        self.parent = parent
        self.children = []

    def pieces(self):
        texts = []
        for child in self.children:
            texts += child.pieces() if isinstance(child, Node) else [child.strip()]
        return (
            [] if self.name in ("script", "style") else [text for text in texts if text]
        )

    def find_all(self, name):
        matches = (
            child.find_all(name) for child in self.children if isinstance(child, Node)
        )
        return [self] * (self.name == name) + [
            node for nodes in matches for node in nodes
        ]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", None)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        self.current.children.append(node := Node(tag, self.current))
        if tag not in VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.name != tag:
            node = node.parent
        self.current = node.parent if node else self.current
        self.handle_comment("")

    def handle_comment(self, data):
        self.current.children.append(Node("", None))

    def handle_data(self, data):
        children = self.current.children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def extract(html):
    """Return the matching extraction rule and the extracted text for an HTML page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    for rule in ("article", "main"):
        for node in builder.root.find_all(rule)[:1]:
            if node.pieces():
                return rule, "\n".join(node.pieces())
    paragraphs = ["".join(node.pieces()) for node in builder.root.find_all("p")]
    return (
        ("paragraphs", "\n\n".join(paragraphs))
        if len(paragraphs) >= 3
        else ("none", "")
    )
