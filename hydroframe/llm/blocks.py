"""Text blocks of HTML pages, and invented pages whose blocks have known roles."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

#: Elements of formulas and drawings, which stand within a line of text.
DRAWN = frozenset("math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced msub msup "
                  "msubsup munder mover munderover mmultiscripts mprescripts none mtable mtr mlabeledtr mtd maction semantics "
                  "annotation annotation-xml svg g path rect circle ellipse line polyline polygon text tspan textpath use image "
                  "switch foreignobject marker lineargradient radialgradient stop pattern clippath mask symbol defs desc metadata "
                  "title style view set animate animatetransform animatemotion mpath filter feblend fecolormatrix fecomposite "
                  "fedropshadow feflood fegaussianblur femerge femergenode femorphology feoffset".split())
#: Elements that stand within a line of text; any other tag without a prefix ends a block.
INLINE = DRAWN | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees as text.
UNSEEN = frozenset("head script style template noscript title iframe object select datalist "
                   "annotation annotation-xml mphantom metadata desc defs symbol clippath mask pattern marker".split())
#: Elements that a new element of the same kind ends.
REPLACED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that a new paragraph, list item or cell may not reach beyond.
SCOPE = frozenset("article aside body div footer form header main nav ol section table ul dl".split())


@dataclass
class Block:
    """A block's text, the tags and class words above it, and its characters in links."""

    text: str
    path: tuple[str, ...]
    linked: int


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, tuple[str, ...]]] = []
        self._text: list[str] = []
        self._linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            path = tuple(word for tag, words in self._open if tag not in INLINE for word in words)
            self.blocks.append(Block(text, path, self._linked))
        self._text, self._linked = [], 0

    def _close(self, names: set[str] | frozenset[str]) -> None:
        """Close the innermost of the named elements with all in it, if one is open in scope."""
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] in names:
                del self._open[depth:]
                return
            if self._open[depth][0] in SCOPE:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE and ":" not in tag:
            self.end_block()
        elif tag in ("br", "text", "mtd"):
            self._text.append(" ")
        if tag == "body" or tag in SCOPE and any(name in ("head", "title") for name, _ in self._open):
            self._open = [x for x in self._open if x[0] not in ("head", "title")]
        if tag in SCOPE:
            self._close({"p"})
        self._close(REPLACED.get(tag, frozenset()))
        if tag not in VOID:
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())
            self._open.append((tag, (f"<{tag}>", *words)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and ":" not in tag:
            self.end_block()
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not any(tag in UNSEEN for tag, _ in self._open):
            self._text.append(data)
            if any(tag == "a" for tag, _ in self._open):
                self._linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page in order, with white space made single."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


#: How pages mark what is not the main text: elements, class words, and typical phrases.
ASIDES = {
    "menu": (["nav", "div", "ul"], "nav navbar navigation menu breadcrumb breadcrumbs topbar tabs toc skip links",
             "Home|About|Contact|News|Products|Login|Search|Next|Previous|Start|Kontakt|Accueil|Inicio"),
    "header": (["header", "div"], "header masthead banner top logo brand site branding tagline",
               "Welcome|The daily page|Search this site|Subscribe|Sign in"),
    "footer": (["footer", "div"], "footer bottom copyright legal colophon imprint credits",
               "© 2024 All rights reserved|Privacy policy|Terms of use|Impressum|Mentions légales|Aviso legal"),
    "sidebar": (["aside", "div", "section"], "sidebar aside side widget related recommended popular trending archive tags rail more",
                "Most read|Related stories|Latest posts|Tags|Archive|You may also like"),
    "notice": (["div", "section", "aside"], "cookie cookies consent notice gdpr alert popup modal overlay privacy message warning paywall",
               "We use cookies to improve this site.|Accept all|Please enable scripts.|Update your browser."),
    "advert": (["div", "aside", "section", "ins"], "ad ads advert advertisement sponsor sponsored promo promotion adsense commercial",
               "Advertisement|Buy now and save|Sponsored|Special offer"),
    "form": (["form", "div"], "form newsletter signup subscribe search login register contact survey",
             "Your email|Send|Name|Password|Subscribe to our newsletter"),
    "comments": (["section", "div", "ol"], "comments comment discussion replies reply respond disqus thread reader responses feedback",
                 "Great read, thanks!|Reply|3 comments|Leave a comment|I do not agree."),
    "share": (["div", "ul"], "share sharing social follow buttons tools toolbar print author byline bio meta",
              "Share|Tweet|Print|Follow us|Email this"),
}
MAIN = (["article", "main", "div", "section"], "article content post entry story text body main prose page single hentry")
FRAMES = "wrapper container page row col layout site outer inner grid wrap app root".split()


def invented_page(sentences: list[str], rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A page in a random layout around the given sentences, and which of its blocks are main text."""
    labels: list[bool] = []

    def pick(options: list):
        return options[rng.integers(len(options))]

    def some(low: int = 1, high: int = 3) -> str:
        return " ".join(pick(sentences) for _ in range(rng.integers(low, high + 1)))

    def named(tags: list[str], words: str, plain: tuple[str, ...]) -> tuple[str, str]:
        tag = pick(tags)
        if tag in plain and rng.random() < 0.6:
            return tag, f"<{tag}>"
        words = [pick(words.split()), *([pick(words.split())] if rng.random() < 0.3 else [])]
        return tag, f'<{tag} {pick(["class", "id"])}="{pick(["-", "_", " "]).join(words)}">'

    def aside(role: str) -> str:
        tags, words, phrases = ASIDES[role]
        tag, start = named(tags, words, ("nav", "header", "footer", "aside", "form"))
        item = lambda: pick(phrases.split("|")) if rng.random() < 0.5 else some(1, 2) if rng.random() < 0.6 else pick(some(1, 1).split() or ["x"])
        count = int(rng.integers(1, 9)) if role in ("menu", "comments", "sidebar") else int(rng.integers(1, 4))
        shape, parts = rng.random(), []
        if shape < 0.25 or count == 1:
            labels.append(False)
            return f"{start}{item()}</{tag}>"
        for _ in range(count):
            text = f'<a href="/x">{item()}</a>' if role in ("menu", "sidebar", "footer", "share") and rng.random() < 0.7 else item()
            inner = "li" if shape < 0.6 or tag in ("ul", "ol") else pick(["p", "div", "p"])
            parts.append(f"<{inner}>{text}</{inner}>")
            labels.append(False)
        listed = "".join(parts)
        return f"{start}<ul>{listed}</ul></{tag}>" if "<li>" in listed and tag not in ("ul", "ol") else f"{start}{listed}</{tag}>"

    def main() -> str:
        tag, start = named(*MAIN, ("article", "main"))
        parts = []
        if rng.random() < 0.8:
            heading = f"<h1>{some(1, 1)}</h1>"
            parts.append(f"<header>{heading}</header>" if rng.random() < 0.1 else heading)
            labels.append(True)
        for _ in range(rng.integers(1, 14)):
            kind = rng.random()
            if kind < 0.06:
                parts.append(aside(pick(["advert", "share", "sidebar", "form", "notice"])))
                continue
            text = some(1, 6) if rng.random() < 0.75 else pick(some(1, 1).split() or ["x"])
            inner = "h2" if kind < 0.12 else "li" if kind < 0.18 else "blockquote" if kind < 0.22 else "div" if kind < 0.26 else "p"
            text = f"<b>{text}<br>" if rng.random() < 0.1 else f'<a href="/y">{text}</a>' if rng.random() < 0.05 else text
            parts.append(f"<ul><li>{text}</li></ul>" if inner == "li" else f"<{inner}>{text}" + f"</{inner}>" * (inner != "p" or rng.random() < 0.9))
            labels.append(True)
        body = "".join(parts)
        if rng.random() < 0.25:
            body = f'<div class="{pick(MAIN[1].split())}">{body}</div>'
        return f"{start}{body}</{tag}>"

    before = [r for r in ("notice", "header", "menu", "advert", "form", "sidebar", "share") if rng.random() < 0.4]
    after = [r for r in ("share", "advert", "comments", "sidebar", "form", "notice", "menu", "footer") if rng.random() < 0.4]
    body = "".join([*(aside(r) for r in before), main(), *(aside(r) for r in after)])
    for _ in range(rng.integers(0, 3)):
        body = f'<div class="{pick(FRAMES)}">{body}</div>'
    return f"<html><head><title>{some(1, 1)}</title></head><body>{body}</body></html>", labels
