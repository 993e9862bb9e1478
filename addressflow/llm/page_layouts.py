"""Synthetic pages in common layouts, used to train a page model to identify article content.

Crawl data is unlabelled, and the pages that do mark up their article cover few layouts. Synthetic
pages cover the rest. Their text is random because the model uses only structure and lengths.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from addressflow.llm.main_text import label_by_markup

# Maps each page section to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer legal"),
    "sidebar": ("aside", "sidebar widget related-posts"),
    "notice": ("div", "cookie-banner notice alert"),
    "advert": ("div", "ad advert sponsored promo"),
    "share": ("div", "share social tags"),
    "comments": ("section", "comments discussion"),
    "comment": ("article", "comment reply"),
    "article": ("article", "post article story content entry"),
    "title": ("header", "title entry-header"),
    "body": ("div", "entry-content article-body text"),
    "main": ("main", "main content primary"),
    "frame": ("div", "page wrapper container row with-sidebar"),
}


def training_pages(
    pages: DataFrame, n_synthetic: int = 900, n_marked_up: int = 100
) -> DataFrame:
    """Build a labelled training set from synthetic pages and crawled pages with article markup."""
    synthetic = generate_synthetic_pages(
        pages.sparkSession, range(n_synthetic), tricky=True
    )
    return synthetic.union(label_by_markup(pages, n_marked_up))


def generate_synthetic_pages(
    spark: SparkSession, seeds: range, tricky: bool = False
) -> DataFrame:
    """Generate one labelled page ``(html, text)`` per seed.

    With ``tricky``, a page may leave sections unmarked, nest comments inside the article, or split
    the article across containers with different classes.
    """
    rows = [_SyntheticPage(seed, tricky).row() for seed in seeds]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _SyntheticPage(random.Random):
    """A random page that uses semantic tags, descriptive class names, or neither."""

    def __init__(self, seed: int, tricky: bool):
        super().__init__(seed)
        self.tricky = tricky
        self.markup = self.choice(["semantic", "named", "named", "opaque", "bare"])
        self.lines = []
        self.classes = {}
        self.unmarked = []

    def row(self) -> dict[str, str]:
        title = self.words(3, 9)
        column = self.article(title) + self.perhaps(0.5, self.comments)
        column = self.perhaps(0.3, self.advert) + column + self.perhaps(0.2, self.form)
        columns = [self.part("main", column) if self.random() < 0.5 else column]
        columns.insert(self.randrange(2), self.perhaps(0.7, self.sidebar))
        middle = "".join(columns)
        if self.random() < 0.15:
            rows = [
                [self.perhaps(0.6, self.remark)],
                columns,
                [self.perhaps(0.6, self.remark)],
            ]
            middle = f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"
        elif self.random() < 0.4:
            middle = self.part("frame", middle)
        parts = [self.perhaps(0.7, self.header), self.perhaps(0.7, self.menu), middle]
        parts += [self.perhaps(0.2, self.advert), self.perhaps(0.9, self.footer)]
        parts.insert(self.choice([0, 2, 5]), self.perhaps(0.5, self.notice))
        body = (
            self.part("frame", "".join(parts))
            if self.random() < 0.3
            else "".join(parts)
        )
        page_title = self.choice(
            [title, f"{title} | {self.words(1, 2)}", self.words(1, 3)]
        )
        html = (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>"
        )
        return {"html": html, "text": "\n".join(self.lines)}

    def article(self, title: str) -> str:
        if self.random() < 0.03 and self.markup in ("semantic", "named"):
            return ""
        head = ""
        if self.random() < 0.85:
            head = self.content(self.choice(["h1", "h1", "h1", "h2"]), title)
            head = self.part("title", head) if self.random() < 0.2 else head
        tag = self.choice(["p"] * 8 + ["div", "br", "div p", "div div p"])
        n_sections = self.choice([1] * 6 + [2, 3]) if self.markup != "bare" else 1
        sections = [self.section(tag, headed=n > 0) for n in range(n_sections)]
        if n_sections > 1 and self.random() < 0.3:
            sections = [f"<section>{section}</section>" for section in sections]
        elif n_sections > 1 and self.markup == "semantic":
            sections[1:] = [f"<section>{section}</section>" for section in sections[1:]]
        elif n_sections > 1 and self.tricky and self.random() < 0.5:
            sections = [
                f'<div class="s{n}">{section}</div>'
                for n, section in enumerate(sections)
            ]
        elif n_sections > 1 or self.random() < 0.3:
            sections = [self.part("body", section) for section in sections]
        inner = (
            head
            + self.perhaps(0.3, self.advert).join(sections)
            + self.perhaps(0.2, self.share)
        )
        if self.markup in ("semantic", "named"):
            inner += self.perhaps(0.15, self.footer)
        # An article with no wrapper element is only identifiable if the boilerplate is marked up.
        if self.markup in ("semantic", "named") and self.random() < 0.15:
            return inner
        if not self.tricky:
            is_marked_up = self.markup in ("semantic", "named")
            return self.part(
                "article", inner + self.perhaps(0.15 * is_marked_up, self.comments)
            )
        self.unmarked = self.choice([[], ["comments", "comment"]])
        inner = self.part("article", inner + self.perhaps(0.25, self.comments))
        self.unmarked = self.sample(sorted(_PAGE_SECTIONS), self.choice([0, 0, 4, 8]))
        return inner

    def section(self, tag: str, headed: bool) -> str:
        heading = self.perhaps(
            0.5 * headed, lambda: self.content("h2", self.words(1, 4))
        )
        blocks = [heading, self.content(tag, self.prose(1, 70))]
        for _ in range(self.choice([0, 1, 2, 3, 5, 9])):
            draw = self.random()
            if draw < 0.12:
                blocks.append(
                    self.content(self.choice(["h2", "h3", "pre"]), self.words(1, 8))
                )
            elif draw < 0.18:
                items = (self.content("li", self.words(1, 12)) for _ in range(3))
                blocks.append(f"<ul>{''.join(items)}</ul>")
            elif draw < 0.22:
                blocks.append(
                    f"<blockquote>{self.content('p', self.prose(3, 30))}</blockquote>"
                )
            elif draw < 0.26:
                blocks.append(self.table())
            elif draw < 0.36 and self.markup in ("semantic", "named"):
                blocks.append(
                    self.choice([self.advert, self.sidebar, self.form, self.notice])()
                )
            blocks.append(self.content(tag, self.prose(1, self.choice([4, 60, 60]))))
        return "".join(blocks)

    def table(self) -> str:
        def render_row(tag: str) -> str:
            return f"<tr>{''.join(self.content(tag, self.words(1, 4)) for _ in range(2))}</tr>"

        head = self.perhaps(0.5, lambda: f"<thead>{render_row('th')}</thead>")
        return f"<table>{head}{render_row('td')}</table>"

    def content(self, tag: str, text: str) -> str:
        self.lines.append(text)
        first, space, rest = text.partition(" ")
        html = (
            f'<a href="/x">{first}</a>{space}{rest}' if self.random() < 0.15 else text
        )
        for name in reversed(tag.split()):
            html = f"{html}<br>" if name == "br" else f"<{name}>{html}</{name}>"
        return html

    def part(self, role: str, inner: str) -> str:
        tag, names = _PAGE_SECTIONS[role]
        if self.markup == "bare" or role in self.unmarked:
            return f"<div>{inner}</div>"
        if self.markup == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{inner}</{tag}>"
        name = (
            f"c{len(self.classes)}"
            if self.markup == "opaque"
            else self.choice(names.split())
        )
        tag = tag if self.markup == "semantic" else "div"
        return f'<{tag} class="{self.classes.setdefault(role, name)}">{inner}</{tag}>'

    def header(self) -> str:
        tag = self.choice(["div", "p", "h2", "h1"])
        site_name = f'<{tag}><a href="/">{self.words(1, 3)}</a></{tag}>'
        extras = self.perhaps(0.5, self.remark) + self.perhaps(0.4, self.menu)
        return self.part("header", site_name + extras)

    def menu(self) -> str:
        return self.part("menu", self.links())

    def share(self) -> str:
        return self.part("share", self.links())

    def footer(self) -> str:
        return self.part("footer", self.remark() + self.perhaps(0.5, self.links))

    def notice(self) -> str:
        return self.part(
            "notice", self.remark() + self.choice(["", "<button>OK</button>"])
        )

    def advert(self) -> str:
        if self.markup == "named" and self.random() < 0.2:
            return f'<p class="sponsored">{self.prose(4, 25)}</p>'
        return self.part("advert", self.remark())

    def sidebar(self) -> str:
        widgets = [
            self.choice([self.remark, self.links])() for _ in range(self.randint(1, 3))
        ]
        return self.part("sidebar", f"<h3>{self.words(1, 3)}</h3>{''.join(widgets)}")

    def form(self) -> str:
        return f"<form>{self.remark()}<label>{self.words(1, 2)}</label><input></form>"

    def comments(self) -> str:
        author_template = self.choice(
            ["<b>{}</b>", '<a href="/u">{}</a>', "<h4>{}</h4>", ""]
        )
        posts = [
            f"{author_template.format(self.words(1, 2))}<p>{self.prose(3, 60)}</p>"
            for _ in range(self.choice([1, 2, 3, 6]))
        ]
        cards = "".join(self.part("comment", post) for post in posts)
        thread = self.choice(
            [cards, cards, f"<ol><li>{'<li>'.join(posts)}</ol>", "".join(posts)]
        )
        return self.part("comments", self.choice(["", "<h3>Replies</h3>"]) + thread)

    def links(self) -> str:
        links = [
            f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.randint(2, 4))
        ]
        list_html = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self.choice([list_html, " | ".join(links)])

    def remark(self) -> str:
        return self.choice(["{}", "<p>{}</p>"]).format(self.prose(3, 30))

    def perhaps(self, probability: float, render) -> str:
        return render() if self.random() < probability else ""

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + self.choice([".", ".", ".", ""])

    def words(self, min_words: int, max_words: int) -> str:
        letters = self.choices(
            string.ascii_lowercase, k=self.randint(min_words, max_words)
        )
        return " ".join(letter * (2 + ord(letter) % 7) for letter in letters)
