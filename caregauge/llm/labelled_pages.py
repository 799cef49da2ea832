"""Synthetic training data for the default block classifier.

Articles of varying structure and length are surrounded by menus, notices, adverts, comments and sidebars. Pages
cycle through descriptive, bare, misleading and flat markup, so that the classifier cannot overfit to tag or class
names. The features use word counts rather than the words themselves, so words are numbered placeholders.
"""

import random
from itertools import count

MARKUP_STYLES = ("semantic", "named", "bare", "bare", "misleading", "flat")

# Descriptive markup for each page section: its semantic tag and its candidate class names.
_SECTION_MARKUP = {
    "masthead": ("header", "site-header masthead topbar"),
    "menu": ("nav", "menu navbar main-nav"),
    "notice": ("dialog", "cookie-notice consent alert"),
    "advert": ("aside", "ad promo inline-ad banner sponsored-by-partner"),
    "article": ("article", "post story article"),
    "heading": ("header", "post-header titles"),
    "body": ("div", "entry-content post-body copy"),
    "form": ("form", "newsletter signup-box"),
    "links": ("aside", "related more"),
    "comments": ("section", "comments comment-list replies"),
    "comment": ("article", "comment item"),
    "sidebar": ("aside", "sidebar widget-area"),
    "footer": ("footer", "footer site-footer copyright"),
    "page": ("main", "wrapper page container"),
    "section": ("section", "part chapter"),
    "inset": ("div", "highlight note figure"),
}
# Markup that looks like boilerplate, but that real sites use for articles, their sections or page wrappers.
_MISLEADING_MARKUP = {
    "page": [
        'div class="has-sidebar"',
        'div class="sidebar-left"',
        "form",
        'div id="nav-wrapper"',
    ],
    "article": [
        'article class="comments-closed"',
        'div class="tag-cookies"',
        'div class="widget"',
    ],
    "body": ['div class="share-enabled"', 'div class="ad-free"', "div"],
    "section": [
        'section id="cookie-dough"',
        'div id="related-work"',
        'section id="market-share"',
    ],
}


def generate_labelled_pages(n_pages: int = 480, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, with one content block per line. Deterministic for a given seed."""
    rng = random.Random(seed)
    generators = (
        _PageGenerator(rng, MARKUP_STYLES[i % len(MARKUP_STYLES)])
        for i in range(n_pages)
    )
    return [
        (generator.page(), "\n".join(generator.content)) for generator in generators
    ]


class _PageGenerator:
    """Generates one synthetic page and records its main text blocks in ``content``."""

    def __init__(self, rng: random.Random, markup_style: str):
        self.content = []
        self._rng = rng
        self._naming = markup_style
        self._numbers = count()
        self._is_telling, self._is_terse = markup_style in (
            "semantic",
            "named",
        ), markup_style != "flat" and self._chance(0.25)
        # Cap boilerplate length: long, unmarked boilerplate is indistinguishable from a flat or short article.
        self._most_words = (
            70
            if self._is_telling or not (self._is_terse or markup_style == "flat")
            else 12
        )
        self._text_tag = "div" if markup_style == "bare" and self._chance(0.25) else "p"

    def page(self) -> str:
        article = self._story() if not self._is_telling or self._chance(0.8) else ""
        title = (
            self.content[0]
            if self.content and len(self.content[0]) < 70 and self._chance(0.6)
            else "Site"
        )
        before = self._some(
            (0.7, self._masthead),
            (0.9, self._menu),
            (0.3, self._notice),
            (0.5, self._advert),
        )
        after = self._some(
            (0.4, self._links),
            (0.4 * bool(article), self._comments),
            (0.4, self._sidebar),
        )
        after += self._some(
            (0.2, self._advert),
            (0.2, self._form),
            (0.3, self._menu),
            (0.9, self._footer),
        )
        layouts = [
            before + article + after,
            before + self._box("page", article + after),
        ]
        layouts += [
            self._box("page", before + article + after),
            before + self._box("page", article) + after,
        ]
        return f"<title>{title}</title>" + (
            article if self._chance(0.2) else self._rng.choice(layouts)
        )

    def _story(self) -> str:
        is_short = self._is_terse
        heading_tag = self._rng.choice(["h1", "h1", "h1", "h1" if is_short else "h2"])
        headline = (
            self._kept(heading_tag, 1, 12, links=self._chance(0.15))
            if is_short or self._chance(0.8)
            else ""
        )
        if headline and self._chance(0.4):
            headline = self._box(
                "heading",
                headline + self._text("p" if self._is_telling else "div", 2, 7, 0.3),
            )
        if is_short:
            body = "".join(
                self._paragraph(1, 9) for _ in range(self._rng.randint(0, 4))
            )
            return self._box(
                "article",
                headline + body + self._some((0.2, self._table), (0.15, self._links)),
            )
        intro = self._paragraph(25 if self._naming == "flat" else 1, 50)
        passages = [
            intro + self._passage(),
            *(self._section() for _ in range(self._rng.choice([0, 0, 1, 2]))),
        ]
        body = (
            self._box("body", "".join(passages))
            if self._chance(0.3)
            else "".join(passages)
        )
        return self._box(
            "article",
            headline + body + self._some((0.25, self._links), (0.4, self._comments)),
        )

    def _passage(self) -> str:
        short_para = lambda: self._paragraph(1, 12)
        long_para = lambda: self._paragraph(20, 110)
        advert = (0.2 * (self._text_tag == "p"), self._advert)
        options = [
            (0.3, short_para),
            (0.1, self._list),
            (0.05, self._table),
            advert,
            (0.3, long_para),
        ]
        options += [
            (0.15, self._listing),
            (
                0.2,
                lambda: self._box("inset", long_para() + self._some((0.5, long_para)))
                + short_para(),
            ),
        ]
        ending = self._some((0.35 * (self._naming != "flat"), short_para))
        return (
            self._some(
                *self._rng.sample(options, len(options)),
                (1 if self._naming == "flat" else 0.7, long_para),
            )
            + ending
        )

    def _section(self) -> str:
        section = (
            self._kept(self._rng.choice(["h2", "h3"]), 1, 6)
            + self._paragraph(8, 60)
            + self._passage()
        )
        return self._box("section", section) if self._chance(0.4) else section

    def _paragraph(self, min_words: int, max_words: int) -> str:
        link_density = self._rng.choice(
            [0, 0, 0, 0.1, 0.3 if max_words > 12 or self._naming == "flat" else 0.7]
        )
        return self._kept(self._text_tag, min_words, max_words, link_density)

    def _listing(self) -> str:
        return self._box(
            "inset", self._kept("pre", 2, 30) if self._chance(0.6) else self._table()
        )

    def _list(self) -> str:
        return f"<ul>{''.join(self._kept('li', 1, 14) for _ in range(3))}</ul>"

    def _table(self) -> str:
        return f"<table><tr>{''.join(self._kept('td', 1, 3) for _ in range(3))}</tr></table>"

    def _masthead(self) -> str:
        site_name = self._text(
            "h1" if self.content and self._chance(0.3) else "div",
            1,
            4,
            self._chance(0.5),
        )
        return self._box(
            "masthead", site_name + self._some((0.4, lambda: self._loose(3, 8)))
        )

    def _menu(self) -> str:
        items = "".join(
            self._text("li", 1, 2, 1) for _ in range(self._rng.randint(2, 6))
        )
        return self._box(
            "menu",
            f"<ul>{items}</ul>" if self._chance(0.7) else self._loose(4, 12, 0.9),
        )

    def _links(self) -> str:
        items = "".join(
            self._text("li", 2, 12, self._rng.choice([0.85, 1]))
            for _ in range(self._rng.randint(2, 4))
        )
        link_list = (
            self._some((0.5, lambda: self._text("h3", 1, 3))) + f"<ul>{items}</ul>"
        )
        return self._box("links", link_list) if self._chance(0.6) else link_list

    def _notice(self) -> str:
        return self._box("notice", self._loose(8, 40, 0.1))

    def _advert(self) -> str:
        ad_text = self._text("span", 2, 35, self._rng.choice([0, 0, 0.3]))
        ad_html = self._box(
            "advert",
            f"<p>{ad_text}</p>" if self._is_telling and self._chance(0.4) else ad_text,
        )
        return f"<div>{ad_html}</div>" if self._naming == "flat" else ad_html

    def _form(self) -> str:
        return self._box("form", self._loose(3, 35))

    def _comments(self) -> str:
        if self._naming == "flat":
            return ""
        has_author = self._chance(0.5)
        n_comments = self._rng.choice([1, 1, 2, 4])

        def generate_comment() -> str:
            author = self._loose(2, 6, self._rng.choice([0, 0.4])) if has_author else ""
            return self._box("comment", author + self._text("p", 3, 70))

        if not has_author and self._chance(0.7):
            return self._box(
                "comments", "".join(self._text("p", 3, 60) for _ in range(n_comments))
            )
        heading = self._some(
            (0.6 * has_author, lambda: self._text(self._rng.choice(["h2", "h3"]), 1, 3))
        )
        return self._box(
            "comments", heading + "".join(generate_comment() for _ in range(n_comments))
        )

    def _sidebar(self) -> str:
        about_html = (
            ""
            if self._naming == "flat"
            else self._some((0.6, lambda: self._text("h3", 1, 3))) + self._loose(8, 45)
        )
        return self._box("sidebar", about_html + self._some((0.7, self._links)))

    def _footer(self) -> str:
        lines = [
            self._loose(2, 35, self._rng.choice([0, 0, 0.4]))
            for _ in range(self._rng.choice([1, 1, 2, 3]))
        ]
        return self._menu() * (self._naming == "flat") + self._box(
            "footer", "".join(lines)
        )

    def _box(self, section: str, inner_html: str) -> str:
        tag, class_names = _SECTION_MARKUP[section]
        start_tag = {
            "semantic": tag if section != "comments" else 'section id="comments"',
            "named": f'div class="{self._rng.choice(class_names.split())}"',
            "misleading": self._rng.choice(_MISLEADING_MARKUP.get(section, ["div"])),
        }.get(self._naming, "div")
        return (
            inner_html
            if self._naming == "flat"
            else f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
        )

    def _kept(self, tag: str, min_words: int, max_words: int, links: float = 0) -> str:
        return self._text(tag, min_words, max_words, links, self.content)

    def _loose(self, min_words: int, max_words: int, links: float = 0) -> str:
        return self._text(self._rng.choice(["div", "p"]), min_words, max_words, links)

    def _text(
        self,
        tag: str,
        min_words: int,
        max_words: int,
        links: float = 0,
        content_blocks: list[str] | None = None,
    ) -> str:
        n_words = self._rng.randint(
            min_words,
            min(max_words, self._most_words) if content_blocks is None else max_words,
        )
        words = [f"w{next(self._numbers)}" for _ in range(n_words)]
        if content_blocks is not None:
            content_blocks.append(" ".join(words))
        n_linked = int(links * len(words))
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def _some(self, *options: tuple) -> str:
        return "".join(
            generate() for probability, generate in options if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
