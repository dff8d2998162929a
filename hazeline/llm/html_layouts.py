"""Synthetic labelled training pages: paragraphs placed in random site layouts, with known ground-truth main text.

A layout marks its regions with HTML5 tags, with class names or not at all, so that a model learns to use that markup
where it exists and to fall back on block structure and order where it does not. Some names are noise, and some are
deliberately misleading: an article is tagged with its topics, and its section ids are derived from their headings.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import partial
from html import escape

from hazeline.llm.html_blocks import REGIONS

# Typical boilerplate phrases.
_LINKS = (
    "Home",
    "About us",
    "News",
    "Contact",
    "Privacy policy",
    "Terms of use",
    "Log in",
    "Share",
    "Read more",
)
_PHRASES = {
    "notice": (
        "We use cookies to improve your experience. By continuing you accept them.",
        "Get our newsletter.",
    ),
    "advert": (
        "Advertisement",
        "Sponsored content",
        "Buy now and save on your first order!",
    ),
    "footer": ("© Example Ltd. All rights reserved.", "Copyright · Privacy · Imprint"),
    "comments": ("Comments", "3 replies", "Leave a reply"),
    "form": ("Search", "Your email address", "Sign up"),
}
_SYLLABLES = "the and of to in is a er on re at en ti or al it st ar ing ly co de ma po un ver tion".split()
# Common class name parts: affixes for region names, and prefixes for an article's topics and options.
_AFFIXES = "site page post entry main top area wrap wrapper box list container inner section block body".split()
_MODIFIERS = "has with no category tag topic type layout".split()
_BOILERPLATE_WORDS = [
    word
    for region, (_, words) in REGIONS.items()
    if region != "content"
    for word in words.split()
]


class Layout:
    """A synthetic page. ``html`` is its markup, and ``main_texts`` holds the text of each article block."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self.random = random.Random(seed)
        self.paragraphs = paragraphs if self._chance(0.5) else ()
        self.naming = self.random.choices(["tags", "classes", "none"], [4, 4, 2])[0]
        self.styled_share = self.random.choice([0, 0, 0.3, 0.9])
        self.main_texts: set[str] = set()
        self.html = self._page()

    def _page(self) -> str:
        if self._chance(0.06):
            return self._article()
        # Few sites name every region: some leave the article unnamed, others part of the surrounding boilerplate.
        unnamed = self.random.choices(
            ["nothing", "article", "surroundings"], [12, 3, 5]
        )[0]
        sample_regions = partial(
            self._some, named_share=0.4 if unnamed == "surroundings" else 1
        )
        before = sample_regions(
            {
                "notice": 0.3,
                "header": 0.6,
                "menu": 0.85,
                "advert": 0.35,
                "form": 0.2,
                "sidebar": 0.15,
            }
        )
        after = sample_regions(
            {"comments": 0.45, "sidebar": 0.5, "advert": 0.3, "form": 0.2, "menu": 0.2}
        )
        content = self._article(named=unnamed != "article") + after
        if unnamed != "article" and self._chance(0.55):
            content = self._region(
                "content",
                sample_regions({"menu": 0.3, "advert": 0.2, "sidebar": 0.2}) + content,
                topics=0.1,
            )
        page = (
            before
            + content
            + sample_regions({"footer": 0.9})
            + sample_regions({"notice": 0.15})
        )
        # Some sites wrap the whole page in a form, or in an element named after its layout.
        wrapper = self.random.choices([None, "div", "form"], [26, 13, 1])[0]
        return self._element(wrapper, page, self._topics(0.25)) if wrapper else page

    def _article(self, named: bool = True) -> str:
        headline = self._main(
            self.random.choice(["h1", "h1", "h1", "h2"]),
            self._words(1, 12),
            self._styles(),
        )
        if self._chance(0.3):
            headline = self._region("header", headline, self._chance(0.7))
        lead = (
            self._main("p", self._prose(), self._styles()) if self._chance(0.15) else ""
        )
        tag = "div" if self._chance(0.12) else "p"
        styles = self._styles()
        template = self._box("{}") if self._chance(0.1) else "{}"

        def render_paragraphs(n: int) -> str:
            return "".join(
                self._article_part(
                    template.format(self._main(tag, self._prose(), styles))
                )
                for _ in range(n)
            )

        if self._chance(0.2):
            sections = (
                self._section(render_paragraphs(self.random.randint(1, 3)))
                for _ in range(self.random.randint(1, 4))
            )
            body = render_paragraphs(self.random.randint(0, 4)) + "".join(sections)
        else:
            n_paragraphs = self.random.choice([1, 1, 2, 3, 4, 6, 9, 14, 22])
            body = render_paragraphs(n_paragraphs)
            # A container with its own class is main text if the article continues after it, and boilerplate otherwise.
            if n_paragraphs > 1 and self._chance(0.15):
                body += self._box(f"<p>{escape(self._prose())}</p>")
        if self._chance(0.6 if lead else 0.3):
            body = (
                self._region("content", body) if self._chance(0.5) else self._box(body)
            )
        extras = (
            self._some({"footer": 0.12, "sidebar": 0.12})
            if self.naming != "none"
            else ""
        )
        extras += self._some({"comments": 0.25})
        return self._region(
            "content",
            headline * self._chance(0.9) + lead + body + extras,
            named,
            topics=0.3,
        )

    def _section(self, inner: str) -> str:
        words = [self.random.choice(_BOILERPLATE_WORDS)] * self._chance(0.6) + [
            self._made_up_name()
        ] * self._chance(0.6)
        words = words or [self._made_up_name()]
        heading = self._main(
            self.random.choice(["h2", "h2", "h3"]), " ".join(words).capitalize()
        )
        tag = self.random.choice(["section", "section", "div"])
        return f'<{tag} id="{"-".join(words)}">{heading}{inner}</{tag}>'

    def _article_part(self, paragraph: str) -> str:
        match self.random.randrange(24):
            case 0 | 1:
                return (
                    self._main(
                        self.random.choice(["h2", "h2", "h3", "h4", "h5", "h6"]),
                        self._words(1, 8),
                    )
                    + paragraph
                )
            case 2:
                list_tag, item_tag = self.random.choice(
                    [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("table", "td")]
                )
                items = [
                    self._main(item_tag, self._words(1, 14))
                    for _ in range(self.random.randint(2, 6))
                ]
                return paragraph + self._element(list_tag, "".join(items))
            case 3:
                inset = self._main(
                    self.random.choice(["blockquote", "pre", "figure"]),
                    self._prose(),
                    self._styles(),
                )
                return paragraph + (
                    self._element("div", inset) if self._chance(0.3) else inset
                )
            case 4:
                return "<{0}>{1}</{0}>".format(
                    self.random.choice(["blockquote", "div", "section"]), paragraph
                )
            case 5 | 6:
                regions = ["advert", "advert", "sidebar", "notice", "form", "menu"]
                return paragraph + self._furniture(
                    "menu" if self.naming == "none" else self.random.choice(regions)
                )
            case 7:
                cell_tags = ["th"] * self._chance(0.6) + ["td"] * self.random.randint(
                    1, 3
                )
                rows = [
                    "".join(self._main(tag, self._words(1, 3)) for _ in range(2))
                    for tag in cell_tags
                ]
                return f"{paragraph}<table><tr>{'<tr>'.join(rows)}</table>"
            case 8:
                return self._box(self._main("p", self._prose())) + paragraph
        return paragraph

    def _main(self, tag: str, text: str, classes: str = "") -> str:
        self.main_texts.add(text)
        words = escape(text).split(" ")
        if len(words) > 5 and self._chance(0.2):
            words[1:3] = [f'<a href="/">{words[1]} {words[2]}</a>']
        return f'<{tag} class="{classes}">{" ".join(words)}</{tag}>'

    def _some(self, probabilities: dict[str, float], named_share: float = 1) -> str:
        regions = [
            region
            for region, probability in probabilities.items()
            if self._chance(probability)
        ]
        if self._chance(0.3):
            self.random.shuffle(regions)
        return "".join(
            self._furniture(region, self._chance(named_share)) for region in regions
        )

    def _furniture(self, region: str, named: bool = True) -> str:
        line = (
            self.random.choice(_PHRASES[region])
            if region in _PHRASES and self._chance(0.4)
            else self._words(1, 16)
        )
        line = self.random.choice(
            ["{}", "{}", "<p>{}</p>", '<a href="/">{}</a>', "<div>{}</div>"]
        ).format(escape(line))
        title = "<{0}>{1}</{0}>".format(
            self.random.choice(["h2", "h3", "h4"]), escape(self._words(1, 4))
        )
        title = title if self._chance(0.6) else ""
        n_paragraphs = (
            self.random.randint(1, 3)
            if self.naming != "none" and self._chance(0.35)
            else 0
        )
        prose = "".join(f"<p>{escape(self._prose())}</p>" for _ in range(n_paragraphs))
        match region:
            case "menu":
                inner = self._links() + (line if self._chance(0.1) else "")
            case "header":
                inner = (
                    f"<h1>{escape(self._words(1, 3))}</h1>" * self._chance(0.3) + line
                )
                inner += self._links() * self._chance(0.3)
            case "sidebar":
                teaser = (
                    self._region("content", title + prose)
                    if prose and self._chance(0.5)
                    else title + prose
                )
                inner = teaser + self._links() * (not prose or self._chance(0.5))
            case "comments":
                return self._comments(title, named)
            case "form":
                inner = (
                    title + f"<label>{line}</label><input>" * self._chance(0.7) + line
                )
            case "footer" if self._chance(0.08):
                return f"<address>{escape(self._words(1, 8))}</address>"
            case "footer":
                inner = self._links() * self._chance(0.4) + prose + line
            case _:
                inner = prose or line
        return self._region(region, inner, named)

    def _comments(self, title: str, named: bool) -> str:
        byline = self._element(
            self.random.choice(["div", "div", "b", "h4", "h5", "footer"]), "{who}"
        )
        has_byline = self.naming == "none" or self._chance(0.6)
        template = byline * has_byline + self._element(
            "p" if self._chance(0.8) else "div", "{says}"
        )
        template += '<a href="/">Reply</a>' * self._chance(0.2)
        if self._chance(0.1):
            template = "<dt>{who}</dt><dd>{says}</dd>"
        elif has_byline or self._chance(0.5):
            template = self._element(
                self.random.choice(
                    ["div", "li", "article" if self.naming == "tags" else "div"]
                ),
                template,
            )
        n_comments = self.random.randint(1, 5)
        inner = "".join(
            template.format(who=escape(self._words(1, 4)), says=escape(self._prose()))
            for _ in range(n_comments)
        )
        if template.startswith(("<dt", "<li")):
            inner = self._element("dl" if template.startswith("<dt") else "ul", inner)
        if self._chance(0.25):
            name = (
                self._made_up_name() if has_byline and self._chance(0.6) else "comments"
            )
            return '<{0} id="{1}"><h2>{1}</h2>{2}</{0}>'.format(
                self.random.choice(["section", "div"]), name, inner
            )
        if self._chance(0.4):
            return self._element(
                self.random.choice(["div", "div", "section"]),
                title + inner,
                self._made_up_name(),
            )
        return self._region("comments", title + inner, named)

    def _links(self) -> str:
        max_words = self.random.choice([1, 2, 9])
        texts = (
            self.random.sample(_LINKS, 7)
            if self._chance(0.3)
            else [self._words(1, max_words) for _ in range(7)]
        )
        links = [
            f'<a href="/">{escape(text)}</a>'
            for text in texts[: self.random.randint(2, 7)]
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _region(
        self, region: str, inner: str, named: bool = True, topics: float = 0
    ) -> str:
        naming = self.naming if named else "none"
        tags, names = map(str.split, REGIONS[region])
        (name,) = self.random.choices(
            names, [1 / rank for rank in range(2, len(names) + 2)]
        )
        name = self.random.choice(["{0}", "{0}", "{0}-{1}", "{1}-{0}"]).format(
            name, self.random.choice(_AFFIXES)
        )
        if naming == "tags" and tags and self._chance(0.85):
            return self._element(
                self.random.choice(tags),
                inner,
                name * self._chance(0.3),
                self._topics(topics),
            )
        tag = self.random.choices(["div", "section", "table"], [16, 3, 1])[0]
        return self._element(
            tag, inner, name * (naming != "none"), self._topics(topics)
        )

    def _element(self, tag: str, inner: str, *classes: str) -> str:
        return f'<{tag} class="{" ".join([*classes, self._styles()])}">{inner}</{tag}>'

    def _box(self, inner: str) -> str:
        return self._element("div", inner, self._made_up_name())

    def _topics(self, probability: float) -> str:
        n_topics = self.random.randint(1, 2) * self._chance(probability)
        return " ".join(
            f"{self.random.choice(_MODIFIERS)}-{word}"
            for word in self.random.sample(_BOILERPLATE_WORDS, n_topics)
        )

    def _styles(self) -> str:
        n_classes = self.random.randint(1, 5) if self._chance(self.styled_share) else 0
        return " ".join(self._made_up_name() for _ in range(n_classes))

    def _made_up_name(self) -> str:
        return "".join(self.random.choices(_SYLLABLES, k=3))

    def _prose(self) -> str:
        if self._chance(0.08):
            return self._words(1, 4)
        if self.paragraphs:
            return self.random.choice(self.paragraphs)
        return " ".join(
            self._words(1, 20) + "." for _ in range(self.random.randint(1, 5))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = self.random.randint(min_words, max_words)
        if self.paragraphs:
            return " ".join(
                self.random.choice(self.paragraphs).split(" ", n_words)[:n_words]
            )
        words = (
            "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 3)))
            for _ in range(n_words)
        )
        return " ".join(words).capitalize()

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
