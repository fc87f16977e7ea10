"""Practice pages for the article model: the paragraphs of real pages, set in many layouts.

Real pages carry no labels. A practice page does, because each of its regions is
marked where it is put together; the mark is not among the features.
"""

from __future__ import annotations

import random

ARTICLES = (
    "<article {}>", "<main {}>", "<main><article {}>", '<div class="post-content" {}>', '<div id="content" {}>',
    '<section class="story-body" {}>', '<div class="entry" {}>', '<div role="main" {}>', '<div class="article-text" {}>',
    "<div {}>",
)
# Regions with links, with short notes, and with whole sentences that still aren't the article.
MENUS = ("<nav {}>", '<div class="menu" {}>', '<ul class="breadcrumbs" {}>', '<div id="navigation" {}>', '<div class="related-posts" {}>', '<div class="share" {}>', '<aside class="sidebar" {}>')
NOTES = ('<div class="ad" {}>', "<footer {}>", "<header {}>", '<div id="footer" {}>', '<div class="cookie-notice" {}>', '<div class="banner" {}>', '<form class="newsletter" {}>', '<div class="site-header" {}>', '<p class="copyright" {}>', '<div class="advertisement" {}>')
REMARKS = ('<section id="comments" {}>', '<div class="comment-list" {}>', '<div class="comments" {}>', "<aside {}>", '<div class="sidebar" {}>', '<div class="widget" {}>', '<div class="sponsored" {}>')


def _close(start: str) -> str:
    return "".join(f"</{part.split()[0].rstrip('>')}>" for part in reversed(start.split("<")[1:]))


def compose(paragraphs: list[str], seed: int) -> str:
    """One practice page made of some paragraphs, which must be escaped text."""
    chance = random.Random(seed)
    words = " ".join(paragraphs).split() or ["page"]

    def some_words(most: int) -> str:
        start = chance.randrange(len(words))
        return " ".join(words[start : start + chance.randint(1, most)])

    def region(kind: str) -> str:
        start = chance.choice({"menu": MENUS, "note": NOTES, "remark": REMARKS}[kind])
        if kind == "menu":
            item = chance.choice(("<li><a href=x>{}</a></li>", "<a href=x>{}</a> ", "<div><a href=x>{}</a></div>"))
            inner = "".join(item.format(some_words(3)) for _ in range(chance.randint(2, 9)))
        elif kind == "note":
            inner = chance.choice(("{}", "<p>{}</p>", "<h3>{}</h3>", "<a href=x>{}</a>")).format(some_words(25))
        else:
            block = chance.choice(("<p>{}</p>", "<div class=comment><b>{}</b><p>{}</p></div>", "<li>{}</li>"))
            inner = "".join(
                block.format(*(chance.choice([*paragraphs, some_words(30)]) for _ in range(2)))
                for _ in range(chance.randint(1, 5))
            )
        return start.format("data-region=other") + inner + _close(start)

    body = []
    for text in chance.sample(paragraphs, min(len(paragraphs), chance.choice((1, 2, 4, 8, 30)))) or [some_words(40)]:
        text = some_words(4) if chance.random() < 0.1 else text
        body.append(
            chance.choices(
                ("<p>{}</p>", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<div>{}</div>"),
                (12, 4, 1, 1, 1, 1),
            )[0].format(text)
        )
        if chance.random() < 0.04:
            body.append(region(chance.choice(("menu", "note", "remark"))))
    if chance.random() < 0.8:
        title = f"<h1>{some_words(12)}</h1>"
        body.insert(0, f"<header data-region=article>{title}</header>" if chance.random() < 0.2 else title)
    start = chance.choice(ARTICLES)
    article = start.format("data-region=article") + "".join(body) + _close(start)
    before = [region(chance.choice(("menu", "menu", "note"))) for _ in range(chance.randint(0, 4))]
    after = [region(chance.choice(("menu", "note", "remark"))) for _ in range(chance.randint(0, 4))]
    page = "".join([*before, article, *after])
    return f"<body>{page}</body>" if chance.random() < 0.5 else f'<body><div class="page">{page}</div></body>'
