"""Default labelled training pages for the block classifier.

The pages are synthetic: common layouts with a random number of components of random length. The classifier does not
use the words themselves, so articles repeat one token and boilerplate another, and labels are derived from the token.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from onwing.llm.html_blocks import split_blocks

_MAIN, _OTHER = "main", "rest"
# Markup styles: semantic HTML5 elements, descriptive class names, or plain divs.
_SEMANTIC, _NAMED, _BARE = range(3)
_STYLES = (_SEMANTIC, _NAMED, _BARE)
# Fraction of pages that contain little besides the article.
_PLAIN_PAGE_FRACTION = 0.25
# Element ids that look like boilerplate. They are assigned to both article sections and real boilerplate.
_MISLEADING_NAMES = (
    "side-effects",
    "social-history",
    "job-search",
    "acme-widget",
    "blue-menu",
)


def generate_labelled_pages(
    n_pages: int = 1200, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    pages = [
        _PageGenerator(rng, _STYLES[i % len(_STYLES)]).page() for i in range(n_pages)
    ]
    return [
        (
            page,
            "\n".join(b.text for b in split_blocks(page) if b.text.startswith(_MAIN)),
        )
        for page in pages
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random, style: int):
        self._draw, self._style = rng, style

    def page(self) -> str:
        if self._draw.random() < _PLAIN_PAGE_FRACTION:
            return (
                self._some_of(self._menu(), self._advert())
                + self._article()
                + self._sometimes(self._footer(), 0.4)
            )
        header = self._part(
            "header", "site-header", self._site_name() + self._sometimes(self._menu())
        )
        top = self._some_of(
            self._notice(), header, self._menu(), self._advert(), self._stray()
        )
        sidebar = self._sometimes(self._sidebar())
        widget = self._misnamed(
            self._draw.choice([self._loose_links(), self._paragraph(_OTHER, 3, 60)])
        )
        after_article = self._some_of(
            self._related(), self._advert(), self._comments(), self._form(), widget
        )
        main_column = (
            self._sometimes(self._menu(), 0.2) + self._article() + after_article
        )
        if self._draw.random() < 0.4:
            main_column = self._part("main", "main", main_column)
        middle = self._draw.choice([sidebar + main_column, main_column + sidebar])
        return f"<body>{top}{middle}{self._some_of(self._stray(), self._footer(), self._notice())}</body>"

    def _article(self) -> str:
        title = f"<h1>{self._words(_MAIN, 1, 14)}</h1>"
        boilerplate_factories = [self._related, self._loose_links]
        if self._style != _BARE:
            boilerplate_factories += [
                self._advert,
                self._form,
                self._footer,
                self._sidebar,
            ]
            if self._draw.random() < 0.5:
                lead = f"<p>{self._words(_MAIN, 20, 90)}</p>"
                byline = f"<p>{self._words(_OTHER, 2, 10)}</p>"
                title = self._part(
                    "header", "entry-header", title + self._some_of(lead, byline)
                )
        parts = [title] if self._draw.random() < 0.85 else []
        for i in range(self._draw.choice([1, 2, 4, 6, 9, 14])):
            parts.append(self._passage() if i else self._paragraph(_MAIN, 3, 200))
            parts.append(
                self._sometimes(self._draw.choice(boilerplate_factories)(), 0.12)
            )
        return self._part("article", "post-content", "".join(parts))

    def _passage(self) -> str:
        items = self._several(lambda: f"<li>{self._words(_MAIN, 1, 25)}</li>", 2, 5)
        cells = self._several(lambda: f"<td>{self._words(_MAIN, 1, 6)}</td>", 2, 4)
        section = self._subheading(_MAIN) + self._several(
            lambda: self._paragraph(_MAIN, 12, 200), 1, 3
        )
        weight_by_html = {
            self._paragraph(_MAIN, 15, 300): 10,
            self._paragraph(_MAIN, 1, 15): 4,
            self._subheading(_MAIN) + self._paragraph(_MAIN, 5, 200): 2,
            self._misnamed(section): 0 if self._style == _BARE else 0.7,
            f"<ul>{items}</ul>": 1,
            f"<blockquote>{self._words(_MAIN, 4, 60)}</blockquote>": 1,
            f"{self._words(_MAIN, 3, 200)}<br><br>": 1,
            f"<div>{self._words(_MAIN, 30 if self._style == _BARE else 1, 200)}</div>": 1,
            f"<table><tr>{cells}</tr></table>": 0 if self._style == _BARE else 0.5,
        }
        return self._draw.choices(list(weight_by_html), list(weight_by_html.values()))[
            0
        ]

    def _subheading(self, token: str) -> str:
        tag = self._draw.choice(["h2", "h3", "p"])
        return f"<{tag}>{self._words(token, 1, 10)}</{tag}>"

    def _loose_links(self) -> str:
        """Generate a heading followed by links. Only the links distinguish it from an article subheading."""
        return self._subheading(_OTHER) + self._several(
            lambda: f"<p>{self._link(1, 14)}</p>", 2, 5
        )

    def _misnamed(self, inner_html: str) -> str:
        return f'<section id="{self._draw.choice(_MISLEADING_NAMES)}">{inner_html}</section>'

    def _site_name(self) -> str:
        tag = "div" if self._style == _BARE else self._draw.choice(["div", "h1"])
        return self._draw.choice(
            [
                f"<h1>{self._link(1, 4)}</h1>",
                f"<{tag}>{self._words(_OTHER, 1, 10)}</{tag}>",
            ]
        )

    def _menu(self) -> str:
        list_menu = (
            f"<ul>{self._several(lambda: f'<li>{self._link(1, 3)}</li>', 3, 7)}</ul>"
        )
        inline_menu = self._several(lambda: self._link(1, 3) + " | ", 2, 8)
        return self._part("nav", "menu", self._draw.choice([list_menu, inline_menu]))

    def _related(self) -> str:
        links = self._several(lambda: f"<li>{self._link(1, 14)}</li>", 2, 5)
        if self._draw.random() < 0.4:
            return f"<ul>{links}</ul>"
        return self._part(
            "aside", "related", f"<h3>{self._words(_OTHER, 1, 4)}</h3><ul>{links}</ul>"
        )

    def _sidebar(self) -> str:
        about = self._sometimes(
            f"<h3>{self._words(_OTHER, 1, 4)}</h3>"
        ) + self._paragraph(_OTHER, 6, 60)
        return self._part("aside", "sidebar", about + self._sometimes(self._related()))

    def _advert(self) -> str:
        return self._part(
            "div",
            "advert",
            self._draw.choice([self._words(_OTHER, 1, 40), self._link(2, 15)]),
        )

    def _notice(self) -> str:
        return self._part(
            "div",
            "cookie-notice",
            self._paragraph(_OTHER, 6, 60) + self._sometimes(self._link(1, 3)),
        )

    def _form(self) -> str:
        return f"<form>{self._paragraph(_OTHER, 2, 30)}<label>{self._words(_OTHER, 1, 4)}</label><input></form>"

    def _comments(self) -> str:
        def make_comment() -> str:
            author = self._draw.choice(
                [self._link(1, 3), self._words(_OTHER, 1, 7), ""]
            )
            return self._part(
                "div", "comment", f"<div>{author}</div>{self._paragraph(_OTHER, 3, 90)}"
            )

        heading = self._sometimes(f"<h2>{self._words(_OTHER, 1, 3)}</h2>")
        return self._part(
            "div", "comments", heading + self._several(make_comment, 1, 5)
        )

    def _footer(self) -> str:
        footer_text = self._draw.choice(
            [self._paragraph(_OTHER, 3, 50), self._words(_OTHER, 3, 50)]
        )
        return self._part(
            "footer", "footer", self._sometimes(self._menu()) + footer_text
        )

    def _stray(self) -> str:
        """Generate boilerplate outside the article that has no semantic tag or class name in any markup style."""
        return f"<div>{self._draw.choice([self._paragraph(_OTHER, 2, 50), self._words(_OTHER, 1, 30)])}</div>"

    def _part(self, tag: str, css_class: str, inner_html: str) -> str:
        if self._style == _SEMANTIC and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f"<div>{inner_html}</div>"
            if self._style == _BARE
            else f'<div class="{css_class}">{inner_html}</div>'
        )

    def _paragraph(self, token: str, min_words: int, max_words: int) -> str:
        # Include long outliers so the classifier does not let length override informative markup.
        is_outlier = self._style != _BARE and self._draw.random() < 0.3
        text = self._words(token, min_words, 400 if is_outlier else max_words)
        link = (
            f" <a href='/'>{self._words(token, 1, min(15, 2 * len(text.split())))}</a>"
        )
        return f"<p>{text}{self._sometimes(link, 0.25)}</p>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self._words(_OTHER, min_words, max_words)}</a>"

    def _words(self, token: str, min_words: int, max_words: int) -> str:
        return " ".join(
            [token] * round(min_words * (max_words / min_words) ** self._draw.random())
        )

    def _several(
        self, factory: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            factory() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _sometimes(self, fragment: str, probability: float = 0.6) -> str:
        return fragment if self._draw.random() < probability else ""

    def _some_of(self, *fragments: str) -> str:
        return "".join(map(self._sometimes, fragments))
