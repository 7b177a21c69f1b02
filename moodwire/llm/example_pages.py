"""Generate a small set of labelled synthetic pages as fallback block classifier training data.

Pages are assembled from typical news page components, and each uses one of three markup styles:
semantic HTML elements, class names, or plain divs. The classifier only uses word counts, so
placeholder text is sufficient.
"""

import itertools
import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PAGE_COUNT = 1200

# Maps each page component to its semantic HTML element and class name.
_BOILERPLATE_MARKUP = {
    "menu": ("nav", "menu"),
    "header": ("header", "masthead"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "article": ("article", "post-content"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
}


def generate_example_pages(
    spark: SparkSession, count: int = PAGE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic pages, each with its `html` and expected article `text`."""
    pages = [
        _PageBuilder(random.Random(f"{seed}/{index}"), index % 3)
        for index in range(count)
    ]
    columns = {
        "html": [page.html for page in pages],
        "text": ["\n\n".join(page.article_blocks) for page in pages],
    }
    return spark.createDataFrame(pa.table(columns))


class _PageBuilder:
    def __init__(self, rng: random.Random, style: int) -> None:
        self._dice = rng
        self._style = style
        self._numbers = itertools.count()
        self.article_blocks: list[str] = []
        above = self._some(self._header, self._menu, self._notice, self._advert)
        below = self._some(
            self._sidebar, self._form, self._comments, self._advert, self._notice
        )
        main_html = self._article() + below
        if rng.random() < 0.2:
            main_html = f"<main>{main_html}</main>"
        self.html = f"<body>{above}{main_html}{self._some(self._footer)}</body>"

    def _some(self, *builders: Callable[[], str]) -> str:
        fragments = [builder() for builder in builders if self._dice.random() < 0.7]
        return "".join(self._dice.sample(fragments, len(fragments)))

    def _one_of(self, *weighted_builders: tuple[int, Callable[[], str]]) -> str:
        weights, builders = zip(*weighted_builders)
        return self._dice.choices(builders, weights)[0]()

    def _several(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self._dice.randint(1, max_count)))

    def _words(self, min_words: int, max_words: int) -> str:
        return f"w{next(self._numbers)}" + " word" * (
            self._dice.randint(min_words, max_words) - 1
        )

    def _line(self, min_words: int, max_words: int) -> str:
        return self._dice.choice(["<p>{}</p>", "<div>{}</div>"]).format(
            self._words(min_words, max_words)
        )

    def _links(self, max_words: int) -> str:
        items = self._several(
            lambda: f"<li><a href=/>{self._words(1, max_words)}</a></li>", 12
        )
        return f"<ul>{items}</ul>"

    def _part(self, name: str, inner_html: str, forgotten: float = 0.1) -> str:
        """Wrap a component in the page's markup, or in a plain div with probability `forgotten`."""
        element, class_name = _BOILERPLATE_MARKUP[name]
        style = 2 if self._dice.random() < forgotten else self._style
        tag = (element, f'div class="{class_name}"', "div")[style]
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    def _header(self) -> str:
        template = self._dice.choice(
            ["<h1>{}</h1>", "<h1><a href=/>{}</a></h1>", "<div>{}</div>"]
        )
        return self._part(
            "header", template.format(self._words(1, 4)) + self._line(3, 10)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        return self._part("notice", self._line(8, 90))

    def _advert(self) -> str:
        return self._part("advert", self._line(1, 25))

    def _sidebar(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>"
        items = self._dice.choice([self._links(9), self._several(self._teaser, 3)])
        return self._part("sidebar", heading + self._line(5, 70) + items)

    def _teaser(self) -> str:
        tag = self._dice.choice(["div", "article"])
        return f"<{tag}><h3><a href=/>{self._words(3, 9)}</a></h3>{self._line(10, 35)}</{tag}>"

    def _form(self) -> str:
        return self._part("form", self._line(3, 20) + "<input name=q>")

    def _comments(self) -> str:
        comments = self._several(self._letter, 4)
        return self._part("comments", f"<h3>{self._words(1, 2)}</h3>{comments}")

    def _letter(self) -> str:
        tag = self._dice.choice(["div", "div", "article"])
        return (
            f"<{tag}>{self._some(lambda: self._line(1, 5))}{self._line(3, 140)}</{tag}>"
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._line(4, 30) + self._some(lambda: self._links(2))
        )

    def _article(self) -> str:
        # Articles without a headline always keep their markup to distinguish them from comments.
        if self._style < 2 and self._dice.random() < 0.2:
            return self._part(
                "article", self._paragraphs(1) + self._body(), forgotten=0
            )
        headline = self._content("h1", 1, 14)
        if self._style == 0 and self._dice.random() < 0.3:
            headline = f"<header>{headline}{self._line(2, 8)}</header>"
        random_value = self._dice.random()
        if random_value < 0.05:
            return headline + self._paragraphs(8)
        if random_value < 0.12 and self._style < 2:
            lead = f"<div>{headline}{self._paragraphs(3)}</div>"
            return (
                lead
                + self._advert()
                + self._part("article", self._paragraphs(8), forgotten=0)
            )
        body = self._body()
        return self._part("article", headline + body, forgotten=0.1 * (len(body) > 600))

    def _paragraphs(self, max_extra: int, tag: str = "p", wrapping: str = "{}") -> str:
        first = wrapping.format(self._content(tag, 30, 120))
        return first + self._several(
            lambda: wrapping.format(self._content(tag, 1, 90)), max_extra
        )

    def _body(self) -> str:
        def build_passages(max_count: int) -> str:
            opening = self._content("p", 40, 120) if self._style == 2 else ""
            return opening + self._several(self._passage, max_count)

        return self._one_of(
            (55, lambda: build_passages(self._dice.choice([2, 8, 16]))),
            (10, lambda: f"<div>{build_passages(8)}</div>"),
            (
                10 * (self._style < 2),
                lambda: self._several(lambda: self._content("p", 1, 9), 2),
            ),
            (
                15,
                lambda: self._several(
                    lambda: f"<section>{build_passages(4)}</section>", 3
                ),
            ),
            (8, lambda: self._paragraphs(9, "div")),
            (7, lambda: self._paragraphs(9, wrapping="<div><div>{}</div></div>")),
            (10, lambda: self._content("span", 25, self._dice.choice([100, 400]))),
        )

    def _passage(self) -> str:
        """Return random article content or inline boilerplate (an aside, ad or link list)."""
        rng, content = self._dice, self._content
        return self._one_of(
            (50, lambda: content("p", 10, 120, link_words=rng.choice([0, 0, 2, 6]))),
            (18, lambda: content("p", 1, 9, link_words=rng.choice([0, 0, 0, 1, 6]))),
            (8, lambda: content(rng.choice(["h2", "blockquote", "pre"]), 1, 20)),
            (4, lambda: f"<ul>{self._several(lambda: content('li', 1, 12), 8)}</ul>"),
            (
                1,
                lambda: f"<table><tr>{self._several(lambda: content('td', 1, 4), 8)}</table>",
            ),
            (
                4,
                lambda: f"<section>{self._several(lambda: content('p', 1, 40), 3)}</section>",
            ),
            (4, lambda: content("div", 1, 90)),
            (4, lambda: f"<aside>{self._line(1, 140)}</aside>"),
            (5, lambda: self._line(1, 60).replace(">", " class=ad>", 1)),
            (3, lambda: self._links(8)),
        )

    def _content(
        self, tag: str, min_words: int, max_words: int, link_words: int = 0
    ) -> str:
        text = self._words(min_words, max_words)
        link_text = " link" * link_words
        self.article_blocks.append(text + link_text)
        return f"<{tag}>{text}<a href=/>{link_text}</a></{tag}>"
