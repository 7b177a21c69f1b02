"""HTML text extraction, applied page by page over Arrow batches.

Real-world pages have unclosed elements. Finding where an element ends requires a stack, which
Spark's built-in expressions do not provide.
"""

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

MIN_PARAGRAPHS = 3
# Class names are a less reliable boilerplate signal than tags, so they only down-weight a block.
BOILERPLATE_NAME_WEIGHT = 0.2
# Results use far more memory as Python objects, so flush them after this many characters of HTML.
CHUNK_CHARS = 1 << 20

# HTML block-level elements; their start tags implicitly close an open paragraph.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search "
    "section summary table ul".split()
)
# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that group text blocks, making them candidates for the article container.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_BOUNDARY_TAGS = _BLOCK_TAGS | _CONTAINER_TAGS | {"body"}
_TAG_FLAGS = {"a": "in_link", "pre": "verbatim", "h1": "is_headline"}
# Tags and class, id or role prefixes that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer nav noscript select svg template title".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:["'](?:[^"']*\s)?)?"""
    r"(?:ads?|advert|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar"
    r"|navigation|newsletter|promo|related|share|sidebar|social|teasers?)(?![a-z])",
    re.IGNORECASE,
)

# Suffixes that distinguish a self-closing tag like `<p/>` from an unquoted value like `href=/a/`.
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Every alternative can also stop at end of input, so truncated markup does not leak into the text.
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style)(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))?
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(>?)
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

_ARTICLE_TYPE = pa.struct({"rule": pa.string(), "text": pa.string()})
_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "link_chars": pa.int32(),
        "trust": pa.float64(),
        "verbatim": pa.bool_(),
        "is_headline": pa.bool_(),
        "depth": pa.int32(),
        "furniture_depth": pa.int32(),
        "shared_depth": pa.int32(),
    }
)


@dataclass(slots=True)
class _Element:
    """An element spanning the text nodes in [`start`, `end`); `parent` is its parent's `start`."""

    name: str
    attributes: str
    parent: int
    start: int
    end: int


class _ElementContext(NamedTuple):
    """Features that a text node inherits from its ancestor elements."""

    in_link: bool = False
    trust: float = 1.0
    verbatim: bool = False
    is_headline: bool = False
    depth: int = 0
    furniture_depth: int = 0


def extract_article_text(page: Column) -> Column:
    """Extract (`rule`, `text`) from a page using the first matching rule.

    * `article`: the first `<article>` contains text; its text nodes are joined by newlines.
    * `main`: the same for the first `<main>`.
    * `paragraphs`: there are three or more `<p>` elements; they are joined by blank lines.
    * `none`: the text is empty.

    A text node is the text between tags or comments. Each is entity-decoded and trimmed.
    """
    return _apply_page_parser(read_article, _ARTICLE_TYPE, page)


def extract_text_blocks(page: Column) -> Column:
    """Extract a page's text blocks with the features used for boilerplate detection.

    `link_chars` is the length of the block's link text, and `verbatim` flags preformatted text.
    `trust` is below 1 when the markup indicates boilerplate such as navigation. `depth` is the
    container nesting depth, `furniture_depth` the depth of the innermost boilerplate ancestor, and
    `shared_depth` the number of containers shared with the previous block.
    """
    return _apply_page_parser(read_blocks, pa.list_(_BLOCK_TYPE), page)


def read_article(page: str) -> tuple[str, str]:
    """Apply the `extract_article_text` rules to a single page."""
    text_nodes, _, elements = _parse(page)

    def get_text_fragments(element: _Element) -> list[str]:
        decoded = (
            _decode(node).strip()
            for node in text_nodes[element.start : element.end]
            if node
        )
        return [fragment for fragment in decoded if fragment]

    for rule in ("article", "main"):
        first_match = next(
            (element for element in elements if element.name == rule), None
        )
        if first_match and (fragments := get_text_fragments(first_match)):
            return rule, "\n".join(fragments)
    paragraphs = [
        "".join(get_text_fragments(element))
        for element in elements
        if element.name == "p"
    ]
    if len(paragraphs) < MIN_PARAGRAPHS:
        return "none", ""
    return "paragraphs", "\n\n".join(paragraphs)


def read_blocks(page: str) -> list[tuple]:
    """Split a single page into the blocks described in `extract_text_blocks`."""
    text_nodes, parent_starts, elements = _parse(page)
    # Keyed by each element's start index.
    contexts = {0: _ElementContext()}
    boundaries = {0, len(text_nodes)}
    for element in elements:
        parent_context = contexts[element.parent]
        contexts[element.start] = child_context = _get_child_context(
            element, parent_context
        )
        if element.name == "br":
            text_nodes[element.start] = " " + text_nodes[element.start]
        if (
            child_context.depth > parent_context.depth
            or element.name in _BLOCK_BOUNDARY_TAGS
        ):
            boundaries.update((element.start, element.end))

    blocks, previous_index = [], 0
    for start, end in pairwise(sorted(boundaries)):
        non_blank_indices = [i for i in range(start, end) if text_nodes[i].strip()]
        if non_blank_indices and (
            text := _normalise_text("".join(text_nodes[start:end]))
        ):
            link_chars = sum(
                len(_normalise_text(text_nodes[i]))
                for i in non_blank_indices
                if contexts[parent_starts[i]].in_link
            )
            shared_depth = min(
                contexts[parent].depth
                for parent in parent_starts[previous_index : non_blank_indices[0] + 1]
            )
            blocks.append(
                (
                    text,
                    link_chars,
                    *contexts[parent_starts[non_blank_indices[0]]][1:],
                    shared_depth,
                )
            )
            previous_index = non_blank_indices[-1]
    return blocks


def _get_child_context(element: _Element, context: _ElementContext) -> _ElementContext:
    """Derive an element's context from its parent's context."""
    name, depth = element.name, context.depth + 1
    if name in ("article", "main"):
        # These tags reset any penalty inherited from ancestors, such as an unclosed menu.
        context = context._replace(trust=1.0)
    if name in _BOILERPLATE_TAGS or _has_boilerplate_name(element):
        trust = (
            0.0
            if name in _BOILERPLATE_TAGS
            else context.trust * BOILERPLATE_NAME_WEIGHT
        )
        context = context._replace(trust=trust, depth=depth, furniture_depth=depth)
    if name in _CONTAINER_TAGS:
        return context._replace(depth=depth)
    return (
        context._replace(**{_TAG_FLAGS[name]: True}) if name in _TAG_FLAGS else context
    )


def _parse(page: str) -> tuple[list[str], list[int], list[_Element]]:
    """Return a page's text nodes, the start index of each node's parent, and the elements."""
    parts = _MARKUP.split(page)
    stride = _MARKUP.groups + 1
    text_nodes, _, slashes, names, attributes, brackets = (
        parts[i::stride] for i in range(stride)
    )
    stack = [_Element("", "", 0, 0, len(text_nodes))]
    open_counts: dict[str, int] = {}
    parent_starts, elements = [0], []

    def close_through(name: str, end: int) -> None:
        closed_name = None
        while closed_name != name:
            element = stack.pop()
            closed_name, element.end = element.name, end
            open_counts[closed_name] -= 1

    tags = zip(slashes, names, attributes, brackets)
    for index, (is_end_tag, name, attribute_text, is_complete_tag) in enumerate(
        tags, start=1
    ):
        if is_complete_tag and is_end_tag:
            if open_counts.get(name := name.lower()):
                close_through(name, index)
        elif is_complete_tag:
            name = name.lower()
            if open_counts.get("p") and name in _BLOCK_TAGS:
                close_through("p", index)
            is_void = (
                name in _VOID_TAGS or attribute_text[-2:] in _SELF_CLOSING_SUFFIXES
            )
            end = index if is_void else len(text_nodes)
            elements.append(_Element(name, attribute_text, stack[-1].start, index, end))
            if not is_void:
                stack.append(elements[-1])
                open_counts[name] = open_counts.get(name, 0) + 1
        parent_starts.append(stack[-1].start)
    return text_nodes, parent_starts, elements


def _decode(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return html.unescape(
            re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


def _normalise_text(text: str) -> str:
    return " ".join(_decode(text).split())


def _has_boilerplate_name(element: _Element) -> bool:
    is_candidate = element.attributes and element.name not in ("html", "body", "main")
    return bool(is_candidate and _BOILERPLATE_NAME_PATTERN.search(element.attributes))


def _apply_page_parser(
    parse_fn: Callable[[str], object], result_type: pa.DataType, page: Column
) -> Column:
    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results, char_count = [], 0
            for text in (scalar.as_py() for scalar in batch):
                if char_count >= CHUNK_CHARS:
                    yield pa.array(results, result_type)
                    results, char_count = [], 0
                results.append(None if text is None else parse_fn(text))
                char_count += len(text or "")
            yield pa.array(results, result_type)

    # Mark the UDF nondeterministic so that Spark never duplicates the call in a downstream filter.
    parse_udf = F.arrow_udf(
        parse_pages, from_arrow_type(result_type)
    ).asNondeterministic()
    return parse_udf(F.make_valid_utf8(page))
