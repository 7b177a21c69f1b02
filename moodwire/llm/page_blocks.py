"""Parse HTML pages into text blocks and compute shallow features for each block."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# HTML tags grouped by their role in text extraction: inline, void (no content), ignored (no
# readable text), prose and boilerplate.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ROOT_TAGS = ("html", "body")
# Keywords in a class, id or role that indicate boilerplate, an article or the main content area.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "recommended related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe teaser topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset(["content", "main"])
# A container with fewer words than this, excluding the headline, is a title box, not the story.
_MIN_STORY_WORDS = 25
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits, and they are not valid code points anyway.
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")

BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        "sibling_share": pa.float64(),
        "sibling_count": pa.int32(),
        "in_story": pa.bool_(),
        "after_headline": pa.bool_(),
        "is_prose": pa.bool_(),
        "is_headline": pa.bool_(),
        "in_article": pa.bool_(),
        "in_main": pa.bool_(),
        "in_furniture": pa.bool_(),
    }
)


def extract_text_blocks(html: Column) -> Column:
    """Return a page's text blocks in order, with HTML entities decoded and whitespace collapsed.

    `link_density` is the fraction of a block's words inside links. `sibling_count` is the size of
    its sibling group, and `sibling_share` is that group's word count relative to the page's longest
    run of prose. `in_story` flags the container that starts with the headline or, if there is no
    headline, the one containing that run. The other features come directly from the markup, which
    may be missing or wrong.
    """

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_blocks(page.as_py() or "") for page in pages], pa.list_(BLOCK_TYPE)
        )

    return F.arrow_udf(parse_pages, from_arrow_type(pa.list_(BLOCK_TYPE)))(
        F.make_valid_utf8(html)
    )


def parse_blocks(html: str) -> list[tuple]:
    """Parse one page into blocks, tolerating malformed HTML. See `extract_text_blocks`."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    return parser.finish()


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element. After parsing, `words` (excluding links) and `blocks` are subtree totals."""

    name: str
    parent: "_Element | None" = None
    is_furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    is_unseen: bool = False
    has_title: bool = False
    in_story: bool = False
    words: int = 0
    blocks: int = 0
    block: "_Element" = field(init=False)
    family: "_Element" = field(init=False)

    def __post_init__(self) -> None:
        self.block = self.parent.block if self.name in _INLINE_TAGS else self
        self.family = self


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._root = self._open = _Element("html")
        self._elements: list[_Element] = []
        self._open_names: Counter[str] = Counter()
        self._runs: list[str] = []
        self._link_words = 0
        self._blocks: list[tuple[str, int, int, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._runs.append(" ")
        elif self._breaks_text(tag):
            self._end_block()
            open_tag = self._open.block.name
            if open_tag == "p" or (
                open_tag == tag and tag in _PROSE_TAGS and tag != "blockquote"
            ):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            return
        attr_map, parent = dict(attrs), self._open
        labels = " ".join(attr_map.get(name) or "" for name in ("class", "id", "role"))
        keywords = [] if tag in _ROOT_TAGS else re.findall("[A-Za-z][a-z]+", labels)
        keywords = {word.lower() for word in keywords}
        is_hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or "")
        )
        self._open = _Element(
            tag,
            parent,
            is_furniture=tag in _BOILERPLATE_TAGS
            or not keywords.isdisjoint(_BOILERPLATE_WORDS),
            in_article=parent.in_article
            or not _ARTICLE_WORDS.isdisjoint([tag, *keywords]),
            in_main=parent.in_main or not _MAIN_WORDS.isdisjoint([tag, *keywords]),
            in_link=parent.in_link or (tag == "a" and "href" in attr_map),
            is_unseen=parent.is_unseen or tag in _IGNORED_TAGS or is_hidden,
            has_title=tag in ("h1", "main"),
        )
        self._elements.append(self._open)
        self._open_names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_names[tag]:
            closed = self._open
            if self._breaks_text(closed.name):
                self._end_block()
            self._open = closed.parent
            self._open_names[closed.name] -= 1
            if closed.name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open.is_unseen:
            self._runs.append(data)
            if self._open.in_link:
                self._link_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do; the inherited method raises on some of them."""
        return self.parse_bogus_comment(i)

    def finish(self) -> list[tuple]:
        """Return the parsed blocks, discarding any truncated tag at the end of the page."""
        if not re.match("<[A-Za-z!?/]", self.rawdata):
            self.close()
        self._end_block()
        self._settle_elements()
        sibling_counts = Counter()
        total_words = Counter()
        content_words = Counter()
        for _, word_count, link_words, element in self._blocks:
            sibling_counts[element.family] += 1
            total_words[element.family] += word_count
            content_words[element.family] += (
                0 if element.is_furniture else word_count - link_words
            )
        headline = self._mark_story(content_words)
        blocks = []
        max_words = max([1, *content_words.values()])
        after_headline = headline is None
        for text, word_count, link_words, element in self._blocks:
            after_headline |= element is headline
            share = (
                0.0
                if element.is_furniture
                else min(total_words[element.family] / max_words, 1.0)
            )
            metrics = (
                word_count,
                link_words / word_count,
                share,
                sibling_counts[element.family],
            )
            layout_flags = (
                element.in_story,
                after_headline,
                element.name in _PROSE_TAGS,
                element.name == "h1",
            )
            section_flags = element.in_article, element.in_main, element.is_furniture
            blocks.append((text, *metrics, *layout_flags, *section_flags))
        return blocks

    def _breaks_text(self, tag: str) -> bool:
        return not (tag in _INLINE_TAGS or tag in _IGNORED_TAGS or self._open.is_unseen)

    def _end_block(self) -> None:
        if words := "".join(self._runs).split():
            link_words = min(self._link_words, len(words))
            self._blocks.append(
                (" ".join(words), len(words), link_words, self._open.block)
            )
            self._open.block.words += len(words) - link_words
            self._open.block.blocks += 1
        self._runs, self._link_words = [], 0

    def _settle_elements(self) -> None:
        """Compute subtree totals and set each `family` to the nearest multi-block container.

        The boilerplate flag propagates to descendants, except from a wrapper around the title and
        story, such as a page-wide form, an unclosed menu, or a class like `has-sidebar`.
        """
        if not any(element.has_title for element in self._elements):
            articles = (
                element for element in self._elements if element.name == "article"
            )
            next(articles, self._root).has_title = True
        for element in reversed(self._elements):
            element.parent.words += element.words
            element.parent.blocks += element.blocks
            element.parent.has_title |= element.has_title
        for element in self._elements:
            is_large = element.words > min(self._root.words / 2, 2 * _MIN_STORY_WORDS)
            is_wrapper = element.has_title and (is_large or element.name == "article")
            element.is_furniture &= not is_wrapper
            element.is_furniture |= element.parent.is_furniture
            is_top_level_section = (
                element.parent.name in _ROOT_TAGS and element.name not in _PROSE_TAGS
            )
            if element.blocks < 2 and not is_top_level_section:
                element.family = element.parent.family

    def _mark_story(self, content_words: Counter[_Element]) -> _Element | None:
        """Set `in_story` and return the headline whose sibling group has the most words, if any."""
        titles = (
            element
            for element in self._elements
            if element.name == "h1" and element.words
        )
        headlines = (
            title for title in titles if title.in_article or not title.is_furniture
        )
        story = headline = max(
            headlines, key=lambda title: content_words[title.family], default=None
        )
        while story and story.words < headline.words + _MIN_STORY_WORDS:
            if story.in_article and not story.parent.in_article and story.blocks > 1:
                break
            story = story.parent
        if story is None or (story.name in _ROOT_TAGS and headline.parent is not story):
            story = max(content_words, key=content_words.get, default=self._root)
            while story.parent and story.parent.in_article:
                story = story.parent
        # If the story container is a root element, flag its paragraphs rather than the whole page.
        story.in_story = story.name not in _ROOT_TAGS
        for element in self._elements:
            is_prose_child = element.name in _PROSE_TAGS and element.parent is story
            is_continuation = (
                element.in_article
                and element.parent is story.parent
                and element.blocks > 2
            )
            element.in_story |= (
                element.parent.in_story or is_prose_child or is_continuation
            )
        return headline
