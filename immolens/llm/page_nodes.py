"""Block elements of a web page, with the features that tell an article from what surrounds it."""

from __future__ import annotations

import re
from html import unescape

import numpy as np

# A head up to its end tag, or its start tag alone if the body begins first; tags in scripts and comments begin nothing.
HEAD_END = r"</head\s*>"
HEAD_PARTS = "|".join(
    rf"<{start}.*?(?:{end}|(?={HEAD_END})|\Z)"
    for start, end in [("!--", "-->"), *((rf"{tag}\b", f"</{tag}") for tag in ("script", "style", "template", "noscript", "title"))]
)
HEAD = rf"<head\b[^>]*>(?:(?:[^<]++|{HEAD_PARTS}|<(?!body\b|/head\s*>))*+{HEAD_END})?+"
# Everything that is no visible text, and each tag, in one pass over the source.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|{HEAD}|<title\b[^>]*>[^<]*(?:</title\s*>)?|<svg\b[^>]*/>"
    r"|<(script|style|template|noscript|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
REGION = re.compile(r"data-region=(\w+)")

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A start tag of the same group ends an open element of these.
ENDS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
ENDS = {tag: frozenset(ended.split()) for tag, ended in ENDS.items()}

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = frozenset("p pre blockquote figcaption dd".split())
ITEMS = frozenset("li ul ol dl dt tr td th table option select".split())
ARTICLE = frozenset("article main".split())
AROUND = frozenset("nav header footer aside form button dialog fieldset".split())
ARTICLE_WORDS = frozenset("article content entry main body post story text prose".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement aside author banner bar breadcrumb breadcrumbs byline caption comment comments "
    "consent cookie cookies copyright disclaimer discussion footer form gdpr header login masthead menu meta modal "
    "nav navbar navigation newsletter notice notification pagination popup promo recommended related reply replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)

FEATURES = (
    "heading", "prose", "item", "article_tag", "around_tag", "article_words", "around_words", "within_article",
    "within_around", "depth", "text", "link_share", "text_per_tag", "page_share", "siblings", "place", "sibling_text",
    "before_article",
)


class Page:
    """A page's block elements in page order, parents first; element 0 is the page itself.

    Text outside any block element is a paragraph in a region of its own.
    """

    def __init__(self, source: str):
        self.parents, self.tags, self.words, self.regions = [-1], [""], [frozenset()], [None]
        self.blocks: list[tuple[int, str]] = []
        self.linked, self.markup = [0], [0]
        open_elements, links, run, at, loose = [0], 0, [], 0, False

        def end_block() -> None:
            if run and (text := " ".join(unescape("".join(run)).split())):
                self.blocks.append((open_elements[-1], text))
            run.clear()

        def open_element(tag: str, attributes: str = "") -> None:
            self.parents.append(open_elements[-1])
            open_elements.append(len(self.tags))
            self.tags.append(tag)
            named = " ".join(filter(None, sum(NAMED.findall(attributes), ()))).lower() if attributes else ""
            self.words.append(frozenset(re.split(r"[^a-z]+", named)) if named else frozenset())
            region = REGION.search(attributes) if attributes else None
            self.regions.append(region and region[1])
            self.linked.append(0)
            self.markup.append(1)

        def add_text(text: str) -> None:
            nonlocal loose
            if len(open_elements) == 1 and not text.isspace():
                loose = True
                for tag in ("body", "div", "p"):
                    open_element(tag)
            run.append(text)

        for found in MARKUP.finditer(source):
            if found.start() > at:
                add_text(source[at : found.start()])
                if links:
                    self.linked[open_elements[-1]] += found.start() - at
            at = found.end()
            tag = found[3]
            if not tag:
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    links = 0 if found[2] else 1
                self.markup[open_elements[-1]] += 1
                continue
            if tag in VOID:
                run.append(" ")
                continue
            end_block()
            if loose:
                del open_elements[1:]
                loose = False
            links = 0
            if found[2]:
                for i in range(len(open_elements) - 1, 0, -1):
                    if self.tags[open_elements[i]] == tag:
                        del open_elements[i:]
                        break
                continue
            while len(open_elements) > 1 and (
                self.tags[open_elements[-1]] == "p" or self.tags[open_elements[-1]] in ENDS.get(tag, ())
            ):
                open_elements.pop()
            open_element(tag, found[4])
        if at < len(source):
            add_text(source[at:])
        end_block()

    def features(self) -> np.ndarray:
        """One row of FEATURES for each element."""
        n = len(self.tags)
        text, linked, markup = [0] * n, list(self.linked), list(self.markup)
        for element, block in self.blocks:
            text[element] += len(block)
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            text[parent] += text[i]
            linked[parent] += linked[i]
            markup[parent] += markup[i]
        children, place = [0] * n, [0] * n
        rows, depth, inside, around, seen = [], [0] * n, [0] * n, [0] * n, 0
        for i, tag in enumerate(self.tags):
            parent, words = self.parents[i], self.words[i]
            article_tag, around_tag = tag in ARTICLE, tag in AROUND
            article_words, around_words = len(words & ARTICLE_WORDS), len(words & AROUND_WORDS)
            if i:
                depth[i] = depth[parent] + 1
                place[i] = children[parent]
                children[parent] += 1
            above_in, above_out = (inside[parent], around[parent]) if i else (0, 0)
            rows.append(
                (
                    tag in HEADINGS, tag in PROSE, tag in ITEMS, article_tag, around_tag, article_words, around_words,
                    above_in, above_out, depth[i], text[i], linked[i] / (text[i] + 1), text[i] / (markup[i] + 1),
                    text[i] / (text[0] + 1), 0, place[i], text[parent] - text[i] if i else 0, not seen,
                )
            )
            marked = bool(article_tag or article_words) and not around_words
            seen = seen or marked
            # The innermost named element above counts.
            inside[i] = 1 if marked else 0 if around_tag or around_words else above_in
            around[i] = 1 if around_tag or around_words else above_out
        table = np.array(rows, np.float64)
        table[:, FEATURES.index("siblings")] = [children[parent] if i else 0 for i, parent in enumerate(self.parents)]
        return table

    def labels(self) -> list[bool]:
        """Whether each element lies in a region marked as the article, by the innermost mark."""
        regions: list[str | None] = []
        for i, region in enumerate(self.regions):
            regions.append(region or (regions[self.parents[i]] if i else None))
        return [region == "article" for region in regions]

    def decode(self, margins: np.ndarray, change: float = 0.5) -> str:
        """The article's blocks under the best consistent choice for all elements.

        On the way down, an element is outside, then in the article, then left out
        of it again; nothing returns. Margins say how much an element looks like
        the article; each change costs a little.
        """
        n = len(self.tags)
        outside, article, left_out = (-margins).tolist(), margins.tolist(), (-margins).tolist()
        enters, leaves = [False] * n, [False] * n
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            enters[i] = article[i] - change > outside[i]
            leaves[i] = left_out[i] - change > article[i]
            outside[parent] += max(outside[i], article[i] - change)
            article[parent] += max(article[i], left_out[i] - change)
            left_out[parent] += left_out[i]
        states = [0] * n
        for i in range(1, n):
            state = states[self.parents[i]]
            states[i] = state + (enters[i] if state == 0 else leaves[i] if state == 1 else 0)
        return "\n".join(text for element, text in self.blocks if states[element] == 1)
