"""Generate labelled training pages for the block classifier by wrapping known articles in random boilerplate.

Pages range from semantic HTML, through ``div`` elements with descriptive class names, to markup with no such hints.
Most boilerplate text comes from the same corpus as the article, so the classifier must learn structure and context.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from itertools import batched
from random import Random

# Maps each page component to its semantic tags and the class names commonly used for it on the web.
_PAGE_COMPONENTS = {
    "wrapper": (
        "div",
        "page wrapper container site row layout inner grid content site-content has-sidebar with-nav",
    ),
    "main": (
        "main section",
        "main content main-content primary content-area main-column",
    ),
    "article": (
        "article",
        "article post entry story content blog-post news-article main-text hentry",
    ),
    "body": (
        "div section",
        "article-body entry-content post-content story-body text body-text prose articleBody",
    ),
    "headline": ("header", "entry-header article-header post-header headline title"),
    "header": (
        "header",
        "header site-header masthead banner top topbar branding logo page-head hdr",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumb breadcrumbs pagination pager links topnav toc",
    ),
    "notice": (
        "div dialog aside",
        "cookie cookie-banner cookies consent notice alert gdpr popup modal paywall dialog",
    ),
    "advert": (
        "div aside",
        "ad ads advert advertisement ad-slot sponsor sponsored promo banner adbox promotion",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail secondary complementary aside side-column widget-area",
    ),
    "related": (
        "aside nav",
        "related related-posts more recommended popular teaser trending read-more see-also",
    ),
    "share": (
        "div footer",
        "share social sharing share-buttons tags tools toolbar byline meta author-bio",
    ),
    "form": (
        "form",
        "newsletter subscribe signup search login form contact reply respond",
    ),
    "comments": (
        "section div",
        "comments comment-list comments-area discussion responses replies disqus feedback",
    ),
    "comment": (
        "article li div",
        "comment reply comment-body comment-content user-comment response review",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom colophon copyright legal contentinfo foot ftr disclaimer",
    ),
}

# Tags that delimit components on legacy, pre-CSS pages.
_LEGACY_TAGS = {
    "header": "center div",
    "menu": "center center div menu dir",
    "advert": "center",
    "share": "center address",
    "footer": "address address center div",
}

# Extra classes that a CMS adds to an article. They do not indicate the element's role.
_TAXONOMY_CLASSES = (
    "tag-news category-social type-post has-comments comments-open no-sidebar with-ads status-publish topic-search"
).split()

# CSS utility classes that can appear on any element. They do not indicate its role either.
_UTILITY_CLASSES = (
    "flex flex-col flex-row items-start justify-between gap-x-4 grid col-md-8 row container mx-auto w-full max-w-lg "
    "p-4 mt-2 top-0 bottom-0 text-sm text-left content-center bg-white border rounded shadow relative clearfix card"
).split()

# Headings that distinguish a comment thread from another section of the article.
_THREAD_HEADINGS = "Comments|Comments|Comments (4)|12 comments|Reader comments|Responses|Join the discussion".split(
    "|"
)

# Common boilerplate phrases for each component.
_BOILERPLATE_PHRASES = {
    "menu": "Home|News|About us|Contact|Sign in|Next page|Skip to content|Privacy policy|Terms of use",
    "notice": "We use cookies to improve your experience.|Accept all cookies|Please enable JavaScript to continue.",
    "advert": "Advertisement|Sponsored content|Buy now and save!|Special offer: click here",
    "related": "Related articles|Read more|Most popular|You may also like|Recent posts",
    "share": "Share this article|Follow us|Print|Posted by admin|Tags",
    "form": "Subscribe to our newsletter|Your email address|Search|Submit|Leave a reply",
    "comments": "Comments|3 comments|Reader comments|Join the discussion",
    "comment": "Reply|Guest says:|2 days ago|Anonymous wrote:",
    "footer": "© All rights reserved.|Copyright 2024|Powered by our readers",
}


def render_synthetic_page(
    paragraphs: Sequence[str], filler_lines: Sequence[str], rng: Random
) -> tuple[str, str]:
    """Render a page around ``paragraphs`` and return ``(html, main_text)``. ``filler_lines`` supplies other text.

    The article is occasionally cut to a stub or made as long as the longest comment threads, so that length alone
    does not predict the label.
    """
    if rng.random() < 0.12:
        paragraphs = [
            " ".join(paragraphs[0].split()[: rng.choice([1, 2, 3, 5, 10, 40])])
        ]
    elif rng.random() < 0.06:
        lines = rng.choices(filler_lines, k=rng.randint(20, 150))
        paragraphs = [" ".join(line.split()[-rng.randint(5, 20) :]) for line in lines]
    builder = _PageBuilder(filler_lines, rng)
    html = builder.around(paragraphs)
    return html, "\n\n".join(builder.main_blocks)


class _PageBuilder:
    def __init__(self, filler_lines: Sequence[str], rng: Random):
        self._filler, self._random = filler_lines, rng
        self._semantic, self._named = rng.choice(
            [(1, 0.3), (1, 1), (0.6, 0.7), (0.5, 1), (0, 1), (0, 0.6), (0, 0)]
        )
        self._stock = rng.choice([0, 0, 0.6])
        self._furnished = rng.choice([1] * 8 + [0.3, 0])
        self._styled = rng.choice([0, 0, 0, 0.5])
        self._dated = not self._semantic and self._chance(0.1 if self._named else 0.5)
        self.main_blocks: list[str] = []

    def around(self, paragraphs: Sequence[str]) -> str:
        column = self._some(0.15, self._menu, self._advert, self._notice)
        column += self._article(paragraphs) if self._chance(0.98) else ""
        column += self._some(0.25, self._share, self._related, self._advert, self._form)
        column += self._some(0.35, self._comments) + self._some(
            0.08 * self._named, self._bare_comments
        )
        column = self._maybe_in(
            "main",
            self._some(0.15, self._sidebar) + self._maybe_in("wrapper", column, 0.2),
            0.4,
        )
        middle = (
            self._some(0.2, self._sidebar) + column + self._some(0.35, self._sidebar)
        )
        middle = self._in_table(column) if self._chance(0.08) else middle
        top = self._some(0.6, self._header, self._menu) + self._some(0.3, self._advert)
        bottom = self._some(
            0.1, self._comments, self._related, self._form
        ) + self._some(0.85, self._footer)
        body = self._maybe_in(
            "wrapper", top + self._maybe_in("wrapper", middle, 0.35) + bottom, 0.3
        )
        body = self._in_form(body) if self._chance(0.07) else body
        return f"<html><body>{self._some(0.2, self._notice)}{body}{self._some(0.2, self._notice)}</body></html>"

    def _in_form(self, body: str) -> str:
        return f'<form id="{self._random.choice(["", "form1", "mainForm", "page-form"])}">{body}</form>'

    def _in_table(self, column: str) -> str:
        header, footer = (
            self._random.choice(["", "<tr><td>{}", "<tr><td>{}", "<tr><td><p>{}"])
            for _ in range(2)
        )
        row = f"<tr><td>{self._links('menu', 2)}<td>{column}<td>{self._some(0.5, self._sidebar)}"
        return f"<table>{header.format(self._words(1, 8))}{row}{footer.format(self._label('footer', 20))}</table>"

    def _article(self, paragraphs: Sequence[str]) -> str:
        tag = self._random.choice(["h1"] * 9 + ["h2"] * 3 + ["div"])
        headline = (
            f"<{tag}>{self._main(self._words(1, 12))}</{tag}>"
            if self._chance(0.9)
            else ""
        )
        headline = (
            f"<center>{headline}</center>"
            if self._dated and self._chance(0.3)
            else headline
        )
        headline = self._maybe_in("headline", headline, 0.3) + self._some(
            0.15, self._share
        )
        template = self._random.choice(
            ["<p>{}</p>"] * 8
            + ["<p>{}", "<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        )
        insert_prob = self._random.choice([0, 0.15, 0.4])
        boilerplate_prob = self._random.choice([0, 0, 0.15])
        wrapper = self._random.choice(
            ["{}"] * 6 + ["<section>{}</section>"] * 2 + ["<div>{}</div>"]
        )
        heading = (
            self._random.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"])
            if wrapper != "{}"
            else ""
        )
        renderers = (
            self._inset_advert,
            self._inset_advert,
            self._aside,
            self._related,
            self._form,
        )
        runs = []
        for batch in batched(paragraphs, self._random.randint(1, 5)):
            title = heading and heading.format(self._main(self._words(1, 6)))
            blocks = (
                (self._insertion() if self._chance(insert_prob) else "")
                + template.format(self._main(p))
                for p in batch
            )
            runs.append(
                wrapper.format(title + "".join(blocks))
                + self._some(boilerplate_prob, *renderers)
            )
        runs[-1] += (
            self._times(1, 4, self._insertion) if self._chance(insert_prob) else ""
        )
        is_split = self._named and len(runs) > 1 and self._chance(0.15)
        content = headline + (
            self._split_body(runs)
            if is_split
            else self._maybe_in("body", "".join(runs), 0.35)
        )
        content += self._some(0.12, self._share, self._related) + self._some(
            0.2, self._comments
        )
        content += self._some(0.15 * self._named, self._bare_comments) + self._some(
            0.08, self._headed_comments
        )
        return self._maybe_in(
            self._random.choice(["article"] * 4 + ["main"]),
            content,
            0.4 if self._dated else 0.95,
        )

    def _split_body(self, runs: Sequence[str]) -> str:
        """Split the article across two containers of the same class, with boilerplate between them."""
        split_at = self._random.randrange(1, len(runs))
        class_name = self._name("body")
        separator = self._random.choice(
            [self._inset_advert, self._inset_advert, self._aside, self._form]
        )()
        return separator.join(
            f'<div class="{class_name}">{"".join(half)}</div>'
            for half in (runs[:split_at], runs[split_at:])
        )

    def _insertion(self) -> str:
        """Render a heading, list, blockquote, code block, figure or table that is part of the article."""
        outer, inner, max_items, max_words = self._random.choice(
            [
                ("{}", "<h2>{}</h2>", 1, 8),
                ("{}", "<h3>{}</h3>", 1, 8),
                ("{}", "<p>{}</p>", 1, 3),
                ("<ul>{}</ul>", "<li>{}</li>", 6, 20),
                ("<ol>{}</ol>", "<li>{}", 6, 12),
                ("<dl>{}</dl>", "<dd>{}</dd>", 3, 12),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 40),
                ("{}", "<blockquote>{}</blockquote>", 1, 40),
                ("<pre>{}</pre>", "<code>{}</code>", 1, 30),
                (
                    "<figure><img src=x>{}</figure>",
                    "<figcaption>{}</figcaption>",
                    1,
                    12,
                ),
                ("<table>{}</table>", "<tr><th>{}", 3, 4),
                ("<table><tbody><tr>{}</table>", "<td>{}</td>", 6, 4),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4, 40),
                ("<table>{}</table>", "<tr><td>{}</td></tr>", 5, 40),
            ]
        )
        max_words = 120 if "<h" not in inner and self._chance(0.3) else max_words
        return outer.format(
            self._times(
                1,
                max_items,
                lambda: inner.format(self._main(self._words(1, max_words))),
            )
        )

    def _main(self, text: str) -> str:
        """Record ``text`` as a main-content block and return it escaped, with random inline markup."""
        self.main_blocks.append(" ".join(text.split()))
        words = escape(text).split()
        if len(words) > 5 and self._chance(0.3):
            start = self._random.randrange(len(words) - 2)
            tag = self._random.choice(["a", "a", "b", "em", "span"])
            words[start], words[start + 2] = (
                f"<{tag}>{words[start]}",
                f"{words[start + 2]}</{tag}>",
            )
        templates = (
            ["{}"] * 12
            + ["<b>{}</b>", "<span>{}</span>"]
            + ["<font>{}</font>"] * 4 * self._dated
        )
        return self._random.choice(templates).format(" ".join(words))

    def _header(self) -> str:
        title = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>", "<h1><a>{}</a></h1>", "{}"]
        )
        slogan = f"<p>{self._words(3, 20)}</p>" if self._chance(0.4) else ""
        return self._part(
            "header",
            title.format(self._words(1, 4))
            + slogan
            + self._some(0.3, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _notice(self) -> str:
        button = (
            f"<button>{self._label('notice', 2)}</button>" if self._chance(0.5) else ""
        )
        return self._part("notice", self._prose("notice", 45) + button)

    def _advert(self) -> str:
        link = f"<a>{self._label('advert', 6)}</a>" if self._chance(0.4) else ""
        return self._part(
            "advert", self._prose("advert", self._random.choice([12, 50])) + link
        )

    def _inset_advert(self) -> str:
        """Render an in-article ad, which is identifiable only by its class name or by being a link."""
        if not self._named:
            return f"<div><a>{self._label('advert', 12)}</a></div>"
        tag = self._random.choice(["div", "div", "p", "aside"])
        component = self._random.choice(["advert", "notice"])
        content = (
            self._label(component, 40) if tag == "p" else self._prose(component, 40)
        )
        return f'<{tag} class="{self._name(component)}">{content}</{tag}>'

    def _aside(self) -> str:
        return f"<aside>{self._prose('related', 60)}</aside>" if self._semantic else ""

    def _sidebar(self) -> str:
        max_paragraphs = 6 if 1 in (self._semantic, self._named) else 3

        def render_widget() -> str:
            content = (
                self._links("related", 7)
                if self._chance(0.5)
                else self._times(1, max_paragraphs, self._paragraph)
            )
            return self._maybe_in("sidebar", self._heading("related") + content, 0.5)

        return self._part(
            "sidebar",
            self._times(1, 3, render_widget)
            + self._some(0.2, self._advert, self._form),
        )

    def _related(self) -> str:
        def render_teaser() -> str:
            return self._part(
                "article",
                f"<h3><a>{self._words(3, 9)}</a></h3><p>{self._words(8, 35)}</p>",
            )

        content = (
            self._links("related", 9)
            if self._chance(0.65)
            else self._times(1, 4, render_teaser)
        )
        return self._part("related", self._heading("related") + content)

    def _share(self) -> str:
        return self._part(
            "share",
            self._links("share", 2) if self._named < 1 else self._prose("share", 6),
        )

    def _form(self) -> str:
        fields = f"<label>{self._label('form', 4)}</label><input><button>{self._label('form', 2)}</button>"
        options = self._times(0, 3, lambda: f"<option>{self._words(1, 3)}")
        fields = self._random.choice(
            [
                fields,
                f"<label>{self._label('form', 6)}</label><select>{options}</select>",
            ]
        )
        intro = self._heading("form") + (
            self._prose("form", 30) if self._chance(0.5) else ""
        )
        if self._chance(0.4):
            return f"<form>{intro}{fields}</form>"
        return self._part("form", f"{intro}<form>{fields}</form>")

    def _comments(self) -> str:
        author = self._random.choice(
            ["", "<b>{}</b> ", "<div><a>{}</a></div>", "<h4>{}</h4>", "<p>{}</p>"]
        )
        reply = self._random.choice(["", "", "<a>{}</a>"])
        max_paragraphs = self._random.choice([1, 1, 3])

        def render_comment() -> str:
            body = author.format(self._label("comment", 4)) + self._times(
                1, max_paragraphs, self._paragraph
            )
            return self._part("comment", body + reply.format(self._label("comment", 1)))

        thread = (
            self._thread()
            if self._named == 1 and self._chance(0.4)
            else self._times(1, 7, render_comment)
        )
        return self._part(
            "comments", self._heading("comments") + thread + self._some(0.3, self._form)
        )

    def _bare_comments(self) -> str:
        """Render comments that differ from article paragraphs only by a class name on each or on their container."""
        if self._chance(0.5):
            tag, class_name = self._random.choice(["p", "div"]), self._name("comment")
            inner = "{}" if tag == "p" else self._random.choice(["{}", "<p>{}</p>"])
            return self._times(
                1,
                7,
                lambda: f'<{tag} class="{class_name}">{inner.format(self._words(5, 110))}</{tag}>',
            )
        tag = self._random.choice(["div", "section"])
        return f'<{tag} class="{self._name("comments")}">{self._wrapped(self._thread())}</{tag}>'

    def _headed_comments(self) -> str:
        """Render comments that are identifiable only by their heading."""
        tag = self._random.choice(["section", "section", "div"])
        level = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}><{level}>{self._random.choice(_THREAD_HEADINGS)}</{level}>{self._thread()}</{tag}>"

    def _thread(self) -> str:
        """Render a comment thread, usually a few paragraphs but occasionally much longer than the article."""
        if self._chance(0.1):
            return self._times(10, 120, lambda: f"<p>{self._words(5, 30)}</p>")
        return self._times(1, 7, self._paragraph)

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(0.4, self._menu)
            + self._times(1, 2, lambda: self._prose("footer", 40)),
        )

    def _links(self, component: str, max_words: int) -> str:
        flat_layouts = [
            ("{}", "<a>{}</a> | "),
            ("{}", "<div><a>{}</a></div>"),
            ("<p>{}</p>", "<a>{}</a> "),
        ]
        outer, inner = (
            self._random.choice(flat_layouts)
            if self._chance(0.5)
            else ("<ul>{}</ul>", "<li><a>{}</a></li>")
        )
        return outer.format(
            self._times(2, 7, lambda: inner.format(self._label(component, max_words)))
        )

    def _heading(self, component: str) -> str:
        return self._random.choice(
            ["", "", "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]
        ).format(self._label(component, 4))

    def _paragraph(self) -> str:
        return f"<p>{self._words(5, 110)}</p>"

    def _prose(self, component: str, max_words: int) -> str:
        return self._random.choice(["{} ", "<p>{}</p>", "<span>{}</span>"]).format(
            self._label(component, max_words)
        )

    def _label(self, component: str, max_words: int) -> str:
        return (
            self._random.choice(_BOILERPLATE_PHRASES[component].split("|"))
            if self._chance(self._stock)
            else self._words(1, max_words)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        """Sample a prefix or suffix of a filler line. Markup characters are replaced, so it needs no escaping."""
        words = self._random.choice(self._filler).split()
        count = self._random.randint(min_words, max_words)
        text = " ".join(words[:count] if self._chance(0.5) else words[-count:])
        return text.replace("&", "+").replace("<", "(")

    def _part(self, component: str, content: str) -> str:
        tag = (
            self._random.choice(_PAGE_COMPONENTS[component][0].split())
            if self._chance(self._semantic)
            else "div"
        )
        tag = (
            self._random.choice(_LEGACY_TAGS.get(component, tag).split())
            if self._dated
            else tag
        )
        class_names = f"{self._name(component) if self._chance(self._named) else ''} {self._utilities()}"
        return f'<{tag} class="{class_names}">{self._wrapped(content)}</{tag}>'

    def _wrapped(self, content: str) -> str:
        while utility_classes := self._utilities():
            content = f'<div class="{utility_classes}">{content}</div>'
        return content

    def _utilities(self) -> str:
        return " ".join(
            self._random.sample(
                _UTILITY_CLASSES,
                self._random.randint(1, 9) * self._chance(self._styled),
            )
        )

    def _name(self, component: str) -> str:
        extra_classes = (
            self._random.sample(_TAXONOMY_CLASSES, 2)
            if component == "article" and self._chance(0.3)
            else []
        )
        return " ".join(
            [
                self._random.choice(_PAGE_COMPONENTS[component][1].split()),
                *extra_classes,
            ]
        )

    def _maybe_in(self, component: str, content: str, probability: float) -> str:
        return self._part(component, content) if self._chance(probability) else content

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        shuffled = self._random.sample(renderers, len(renderers))
        return "".join(
            render()
            for render in shuffled
            if self._chance(probability * self._furnished)
        )

    def _times(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
