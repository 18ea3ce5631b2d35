"""Generate labelled training pages for the default extractor: common layouts filled with random words.

The extractor's features are independent of vocabulary, so a model trained here generalizes to real pages. Each
page component is marked up with semantic tags, descriptive class names, or no hints at all.
Some articles are documentation pages whose section names resemble boilerplate hints.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from functools import partial

from obscube.llm.dom import BOILERPLATE_HINTS, HINTS

_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_TOPICS = " ".join(BOILERPLATE_HINTS.values()).split()


def generate_synthetic_pages(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[str]]]:
    """Yield ``html, main_blocks`` for ``count`` random pages."""
    rng = random.Random(seed)
    for _ in range(count):
        generator = _PageGenerator(rng)
        yield generator.page(), generator.main_blocks


class _PageGenerator:
    """Generates one page and records the text of its main content blocks as labels."""

    def __init__(self, rng: random.Random) -> None:
        self.dice = rng
        self.main_blocks: list[str] = []
        self.telling = rng.choice([1, 1, 0.8, 0.5, 0])
        self.inside_article, self.is_glossary = False, self.chance(0.25)
        self.semantic = rng.choice([1, 0.5, 0])
        self.paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])
        self.paragraph_words = rng.choice([4, 15, 40, 80])

    def page(self) -> str:
        if self.chance(0.06):
            return self.nested(self.article())
        top = self.some(
            (0.3, self.notice),
            (0.6, self.site_header),
            (0.8, self.menu),
            (0.4, self.advert),
        )
        column = self.nested(self.article()) if self.chance(0.96) else ""
        column += self.some(
            (0.3, self.extras),
            (0.2, self.advert),
            (0.5, self.comments),
            (0.2, self.form),
        )
        column += self.some(
            (0.3 * column.startswith("<article"), self.titled_furniture)
        )
        if self.chance(0.5):
            column = self.box(
                self.dice.choice(["main", "body"]), self.some((0.3, self.menu)) + column
            )
        columns = self.dice.sample([column, self.some((0.6, self.sidebar))], 2)
        middle = "".join(columns)
        if self.chance(0.1):
            middle = "<table><tr><td>{}</td><td>{}</td></tr></table>".format(*columns)
        elif self.chance(0.3):
            middle = f"<div class='{self.dice.choice(['row', 'content', 'with-sidebar', 'has-ads'])}'>{middle}</div>"
        body = (
            top
            + self.nested(middle)
            + self.some((0.15, self.form), (0.9, self.footer), (0.2, self.notice))
        )
        wrapper = self.dice.choice(
            [
                "{}",
                "{}",
                "{}",
                "<div id='page'>{}</div>",
                "<form method='post'>{}</form>",
            ]
        )
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{wrapper.format(body)}</body></html>"

    def article(self) -> str:
        if self.chance(0.2):
            return self.box(
                self.dice.choice(["article", "article", "main", "body"]),
                self.chapter(1),
                optional=0.1,
            )
        header = (
            self.main(self.dice.choice(["h1"] * 5 + ["h2"]), self.phrase(2, 12))
            if self.chance(0.85)
            else ""
        )
        if self.chance(0.2):
            header += self.box("extras", self.words(2, 6), telling=1)
        if self.chance(0.2):
            header = self.box("header", header)
        if self.chance(0.25):
            body = self.several(
                2,
                4,
                partial(
                    self.section,
                    self.dice.choice(["section", "div", "div class='text'"]),
                ),
            )
        else:
            body = self.box("body", self.flow()) if self.chance(0.3) else self.flow()
        footer = self.told(
            lambda: self.some(
                (0.15, self.extras), (0.15, self.footer), (0.15, self.comments)
            )
        )
        footer += self.some(
            (
                0.08,
                partial(
                    self.titled_furniture,
                    self.dice.choice(["comments", "advertisement"]),
                ),
            )
        )
        return self.box(
            self.dice.choice(["article", "article", "body"]),
            header + body + footer,
            optional=0.1,
        )

    def section(self, opening_tag: str) -> str:
        inner = self.some((0.5, self.subheading)) + self.flow()
        return f"<{opening_tag}>{inner}</{opening_tag.split()[0]}>" + self.told(
            lambda: self.some((0.2, self.advert))
        )

    def chapter(self, level: int) -> str:
        """Generate a documentation section with a heading, content, subsections and an id derived from its topic."""
        topic = [
            *self.words(1, 3).split(),
            self.dice.choice(_TOPICS) if self.chance(0.5) else "topic",
        ]
        anchor = f"id='{'-'.join(topic)}'"
        title_matches_id = level == 1 or self.chance(0.75)
        title = " ".join(topic) if title_matches_id else self.phrase(1, 5)
        heading = (
            self.main(f"h{level}", title)
            if title_matches_id or self.chance(0.6)
            else ""
        )
        make_content = (
            self.definitions
            if self.is_glossary and level > 1
            else partial(self.flow, 3)
        )
        inner = make_content() if level == 3 or self.chance(0.7) else ""
        if level == 1 or level == 2 and (not inner or self.chance(0.2)):
            inner += self.several(1, 10 - 4 * level, partial(self.chapter, level + 1))
        if level == 1 and self.chance(0.5):
            return (
                heading
                + inner
                + self.told(lambda: self.some((0.2, self.extras), (0.2, self.comments)))
            )
        if self.chance(0.15):
            return heading.replace(">", f" {anchor}>", 1) + inner
        tag = "div" if title_matches_id and self.chance(0.3) else "section"
        return f"<{tag} {anchor}>{heading}{inner}</{tag}>"

    def flow(self, max_paragraphs: int = 16) -> str:
        """Generate paragraphs and other content, occasionally interleaved with ads or other boilerplate."""
        rich_content_prob = self.dice.choice([0, 0, 0.1, 0.2])
        boilerplate_prob = self.dice.choice([0, 0, 0.2])
        blocks = [self.subheading, self.items, self.quote, self.table, self.definitions]
        boilerplate = [
            self.advert,
            self.advert,
            self.extras,
            self.form,
            self.sidebar,
            self.notice,
            self.menu,
        ]

        def make_segment() -> str:
            content = self.paragraph() + self.some(
                *((rich_content_prob, block) for block in blocks)
            )
            return content + self.told(
                lambda: self.some((boilerplate_prob, self.dice.choice(boilerplate)))
            )

        return self.several(
            1, min(self.dice.choice([1, 4, 8, 16]), max_paragraphs), make_segment
        )

    def paragraph(self) -> str:
        max_words = 1 + int(self.dice.expovariate(1 / self.paragraph_words))
        start = self.words(1, max_words)
        link = self.words(1, 4)
        end = self.phrase(1, max_words, ends=0.85)
        self.main_blocks.append(f"{start} {link} {end}")
        inline = self.dice.choice(
            ["{}", "{}", "<b>{}</b>", "<a href='/'>{}</a>"]
        ).format(link)
        if self.chance(0.04):
            css_class = self.dice.choice(
                HINTS[self.dice.choice(["advert", "notice"])].split()
            )
            inline += f" <span class='{css_class}'>{self.phrase(1, 20)}</span>"
        return f"<{self.paragraph_tag}>{start} {inline} {end}</{self.paragraph_tag}>"

    def subheading(self) -> str:
        return self.main(
            self.dice.choice(["h2", "h3", self.paragraph_tag]), self.phrase(1, 7)
        )

    def items(self) -> str:
        wrapper, tag = self.dice.choice(
            [("{}", "li"), ("{}", "li"), ("<li>{}</li>", "p")]
        )
        return f"<ul>{self.several(2, 6, lambda: wrapper.format(self.main(tag, self.phrase(1, 15))))}</ul>"

    def definitions(self) -> str:
        def make_entry() -> str:
            return f"{self.main('dt', self.words(1, 3))}<dd>{self.paragraph()}</dd>"

        return f"<dl>{self.several(1, self.dice.choice([1, 5]), make_entry)}</dl>"

    def quote(self) -> str:
        outer, inner = self.dice.choice(
            [
                ("blockquote", "p"),
                ("figure", "figcaption"),
                ("span", "pre"),
                ("div", "p"),
            ]
        )
        return f"<{outer}>{self.main(inner, self.phrase(2, 40))}</{outer}>"

    def table(self) -> str:
        def make_row() -> str:
            return f"<tr>{self.several(2, 3, lambda: self.main('td', self.words(1, 4)))}</tr>"

        return f"<table>{self.several(1, 3, make_row)}</table>"

    def site_header(self) -> str:
        template = self.dice.choice(
            [
                "<h1>{}</h1>",
                "<h1><a href='/'>{}</a></h1>",
                "<div>{}</div>",
                "<a href='/'>{}</a>",
            ]
        )
        return self.box(
            "header",
            template.format(self.words(1, 3))
            + self.some((0.4, self.remark), (0.4, self.menu)),
        )

    def menu(self) -> str:
        return self.box("menu", self.links(2))

    def notice(self) -> str:
        return self.box(
            "notice",
            self.remark(40)
            + self.dice.choice(["", "<a href='/'>ok</a>", "<button>ok</button>"]),
        )

    def advert(self) -> str:
        template = self.dice.choice(["{}", "{}", "<p>{}</p>", "<a href='/'>{}</a>"])
        return self.box("advert", template.format(self.phrase(1, 30, ends=0.8)))

    def extras(self) -> str:
        return self.box("extras", self.some((0.5, self.label)) + self.links(9))

    def sidebar(self) -> str:
        def make_widget() -> str:
            return self.some((0.6, self.label)) + (
                self.links(7) if self.chance(0.6) else self.remark(70)
            )

        return self.box("sidebar", self.several(1, 3, make_widget))

    def form(self) -> str:
        fields = f"<label>{self.words(1, 6)}</label><input name='q'><button>go</button>"
        return self.box(
            "form", self.some((0.3, self.label), (0.5, self.remark)) + fields, telling=1
        )

    def comments(self) -> str:
        tag = self.dice.choice(["div", "div", "li", "article"])
        max_words = self.dice.choice([15, 40, 120])
        template = self.dice.choice(
            [
                "<div>{}</div>{}",
                "<a href='/'>{}</a>{}",
                "{1}",
                "<div class='text'>{1}</div>",
            ]
        )
        css_class = "comment" if self.chance(self.telling * 0.8) else "item"

        def make_comment() -> str:
            return f"<{tag} class='{css_class}'>{template.format(self.words(1, 3), self.remark(max_words))}</{tag}>"

        return self.box(
            "comments", self.some((0.6, self.label)) + self.several(1, 7, make_comment)
        )

    def titled_furniture(self, section_id: str | None = None) -> str:
        """Generate boilerplate marked up like a documentation section, identifiable only by its name or position."""
        section_id = section_id or self.dice.choice(
            HINTS[self.dice.choice(["comments", "extras"])].split()
        )
        saved_hint_prob, self.telling = self.telling, 0
        inner, self.telling = (
            self.dice.choice([self.comments, self.comments, self.sidebar])(),
            saved_hint_prob,
        )
        return f"<section id='{section_id}'><h2>{section_id}</h2>{inner}</section>"

    def footer(self) -> str:
        text = self.dice.choice(["{}", "<p>{}</p>"]).format(
            self.phrase(3, 30, ends=0.7)
        )
        return self.box("footer", self.some((0.4, lambda: self.links(2))) + text)

    def links(self, max_words: int) -> str:
        wrapper, item = self.dice.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        return wrapper.format(
            self.several(
                2, 7, lambda: item.format(f"<a href='/'>{self.words(1, max_words)}</a>")
            )
        )

    def label(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>"

    def remark(self, max_words: int = 15) -> str:
        return f"<p>{self.phrase(3, max_words, ends=0.8)}</p>"

    def main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return (
            f"<{tag}><a href='/'>{text}</a></{tag}>"
            if self.chance(0.1)
            else f"<{tag}>{text}</{tag}>"
        )

    def box(
        self, hint: str, inner: str, telling: float | None = None, optional: float = 0
    ) -> str:
        """Wrap HTML in an element whose tag, class or id indicates its role with probability ``telling``."""
        if self.chance(optional):
            return inner
        if not self.chance(self.telling if telling is None else telling):
            return f"<div class='c{self.dice.randrange(99)}'>{inner}</div>"
        if hint in _SEMANTIC_TAGS and self.chance(self.semantic):
            return f"<{_SEMANTIC_TAGS[hint]}>{inner}</{_SEMANTIC_TAGS[hint]}>"
        prefix = self.dice.choice(
            ["", "", "", "", "site-", "post-", "main-", "article-"]
        )
        tag = self.dice.choice(
            ["div", "section"] if "<" in inner else ["div", "div", "p", "span"]
        )
        use_id = self.chance(0.25) and (tag != "section" or not self.inside_article)
        return f"<{tag} {'id' if use_id else 'class'}='{prefix}{self.dice.choice(HINTS[hint].split())}'>{inner}</{tag}>"

    def nested(self, html: str) -> str:
        depth = self.dice.choice([0, 0, 0, 0, 1, 2, 5])
        return "<div>" * depth + html + "</div>" * depth

    def told(self, make_html: Callable[[], str]) -> str:
        """Generate HTML with markup hints forced on, since nothing else identifies boilerplate inside an article."""
        saved_hint_prob, self.telling, self.inside_article = self.telling, 1, True
        html = make_html()
        self.telling, self.inside_article = saved_hint_prob, False
        return html

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.dice.choices(
            range(3, 9), k=self.dice.randint(min_words, max_words)
        )
        return " ".join(self.dice.randbytes(4).hex()[:length] for length in lengths)

    def phrase(self, min_words: int, max_words: int, ends: float = 0.4) -> str:
        return self.words(min_words, max_words) + "." * self.chance(ends)

    def some(self, *components: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            make_html()
            for probability, make_html in components
            if self.chance(probability)
        )

    def several(
        self, min_count: int, max_count: int, make_html: Callable[[], str]
    ) -> str:
        return "".join(
            make_html() for _ in range(self.dice.randint(min_count, max_count))
        )

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability
