"""Generate labelled training pages without manual annotation, using filler articles in common layouts.

Each page uses semantic tags, named ``div`` elements, or no markup hints at all, so the CRF learns
both how to weight markup features and which features to rely on when they are absent.
"""

from __future__ import annotations

import string
from random import Random

from loadlens.llm.extraction.blocks import ARTICLE, REGION_KEYWORDS

_SEMANTIC_TAGS = {
    "article": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
}
_BOILERPLATE_TEXTS = {
    "advert": ("Advertisement", "Sponsored"),
    "notice": ("We use cookies.", "See our privacy policy."),
    "footer": ("&copy; 2020", "All rights reserved.", "Terms of use"),
    "form": ("Subscribe", "Sign in"),
    "comments": ("Posted by", "Leave a reply"),
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Return ``count`` synthetic ``(html, main_text)`` pairs."""
    rng = Random(seed)
    return [_PageBuilder(rng).compose() for _ in range(count)]


class _PageBuilder:
    def __init__(self, rng: Random) -> None:
        self._rng = rng
        self._style = rng.choice(("semantic", "semantic", "named", "named", "bare"))
        self._lines: list[str] = []

    def compose(self) -> tuple[str, str]:
        prefix = self._some(
            "notice", "header", "menu", "advert", "sidebar", "form", unmarked=0.2
        )
        content = self._article() + self._some(
            "comments", "advert", "form", "sidebar", unmarked=0.4
        )
        if self._chance(0.4):
            content = (
                f"<main>{content}</main>"
                if self._style == "semantic"
                else self._region(ARTICLE, content)
            )
        if self._style != "bare" and self._chance(0.1):
            content = f'<div class="layout with-sidebar">{content}</div>'
        suffix = self._some(
            "sidebar", "advert", "menu", "footer", "notice", unmarked=0.2
        )
        body = prefix + content + suffix
        if self._chance(0.3):
            tag = "form" if self._style != "bare" and self._chance(0.3) else "div"
            body = f"<{tag}>{body}</{tag}>"
        return f"<html><body>{body}</body></html>", "\n".join(self._lines)

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _words(self, max_words: int, min_words: int = 1) -> str:
        count = self._rng.randint(min_words, max_words)
        return " ".join(
            "".join(self._rng.choices(string.ascii_lowercase, k=5))
            for _ in range(count)
        )

    def _prose(self, max_words: int) -> str:
        return self._words(
            self._rng.choice((4, max_words // 2, max_words, max_words))
        ) + "." * self._chance(0.8)

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(max_words)}</a>'
            for _ in range(self._rng.randint(2, 5))
        ]
        if self._chance(0.3):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _main(self, tag: str, text: str) -> str:
        self._lines.append(text)
        first_word, _, rest = text.partition(" ")
        if self._chance(0.15) and (rest or self._style != "bare"):
            text = f'<a href="/">{first_word}</a> {rest}'
        return f"<{tag}>{text}</{tag}>"

    def _article(self) -> str:
        parts = [self._main("h1", self._prose(12))] if self._chance(0.85) else []
        if parts and self._style != "bare" and self._chance(0.25):
            parts = [
                self._region(
                    "header", parts[0] + f"<p>{self._words(5)}</p>" * self._chance(0.5)
                )
            ]
        paragraph_tag = (
            self._rng.choice(("p", "p", "p", "div")) if self._style != "bare" else "p"
        )
        body = self._main(
            paragraph_tag, self._words(80, 20 if self._style == "bare" else 1) + "."
        )
        body += "".join(
            self._passage(paragraph_tag) for _ in range(self._rng.randint(0, 12))
        )
        wrapper = self._rng.choice(
            ("{}", "{}", "<div>{}</div>", "<section>{}</section>")
        )
        parts.append(wrapper.format(body))
        if self._style != "bare" and self._chance(0.3):
            parts.append(
                wrapper.format(
                    self._passage(paragraph_tag)
                    + self._main(paragraph_tag, self._prose(80))
                )
            )
        if self._style != "bare" and self._chance(0.4):
            parts.append(self._some("menu", "footer", "comments"))
        return self._region(ARTICLE, "".join(parts))

    def _passage(self, paragraph_tag: str) -> str:
        match self._rng.randrange(16):
            case 0:
                return self._main(self._rng.choice(("h2", "h3", "h4")), self._words(8))
            case 1:
                tag = self._rng.choice(("ul", "ol"))
                return (
                    f"<{tag}>"
                    + "".join(self._main("li", self._prose(14)) for _ in range(3))
                    + f"</{tag}>"
                )
            case 2:
                return self._main(
                    self._rng.choice(("blockquote", "pre", "figcaption")),
                    self._prose(30),
                )
            case 3:
                return (
                    "<table><tr>"
                    + "".join(self._main("td", self._words(4)) for _ in range(2))
                    + "</table>"
                )
            case 4 | 5 if self._style != "bare":
                return self._aside(
                    self._rng.choice(("advert", "sidebar", "form", "notice", "menu"))
                )
        return self._main(paragraph_tag, self._prose(80))

    def _some(self, *regions: str, unmarked: float = 0.0) -> str:
        return "".join(
            self._aside(region, self._chance(unmarked))
            for region in regions
            if self._chance(0.5)
        )

    def _aside(self, region: str, is_unmarked: bool = False) -> str:
        """Generate a boilerplate region. On a page without markup hints, its text alone must identify it."""
        is_bare = self._style == "bare"
        phrase = ""
        if region in _BOILERPLATE_TEXTS and (is_bare or self._chance(0.3)):
            phrase = self._rng.choice(_BOILERPLATE_TEXTS[region]) + " "
        snippet = self._rng.choice(("{}", "<p>{}</p>")).format(
            phrase + self._prose(16 if is_bare else 50)
        )
        match region:
            case "menu":
                content = self._links(2)
            case "header":
                tag = self._rng.choice(("h1", "div", "p"))
                content = f"<{tag}>{self._words(4)}</{tag}>" + self._links(
                    2
                ) * self._chance(0.5)
            case "sidebar":
                content = (
                    f"<h3>{self._words(3)}</h3>{self._links(8)}"
                    if is_bare or self._chance(0.6)
                    else snippet
                )
            case "form":
                return f"<form>{snippet}<label>{self._words(3)}</label><input><button>Go</button></form>"
            case "comments" if not is_bare:
                content = "".join(
                    self._comment(is_unmarked) for _ in range(self._rng.randint(1, 4))
                )
            case _:
                content = snippet + self._links(3) * self._chance(0.3)
        return f"<div>{content}</div>" if is_unmarked else self._region(region, content)

    def _comment(self, is_unmarked: bool) -> str:
        templates = (
            "{}",
            "<li>{}</li>",
            "<article>{}</article>",
            '<div class="content">{}</div>',
        )
        template = self._rng.choice(templates[:2] if is_unmarked else templates)
        return template.format(
            f"<h4>{self._words(2)}</h4>" * self._chance(0.5)
            + f"<p>{self._prose(80)}</p>"
        )

    def _region(self, region: str, content: str) -> str:
        if self._style == "bare":
            template = (
                "<table><tr><td>{}</td></tr></table>"
                if self._chance(0.2)
                else "<div>{}</div>"
            )
            return template.format(content)
        if self._style == "semantic" and region in _SEMANTIC_TAGS:
            tag = self._rng.choice(_SEMANTIC_TAGS[region])
            return f"<{tag}>{content}</{tag}>"
        tag = self._rng.choice(("div", "div", "section"))
        attribute = self._rng.choice(("class", "id"))
        return f'<{tag} {attribute}="{self._rng.choice(REGION_KEYWORDS[region].split())}">{content}</{tag}>'
