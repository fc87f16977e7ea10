"""A small CSS-selector matcher for crawled HTML, run inside Spark tasks.

Spark has no HTML parser, so page extraction runs this helper once per page. It understands what the site's selectors need: tag names,
classes, ``[attribute=value]`` and the descendant combinator. It tolerates
unclosed tags (an end tag closes every element opened after its start) and
keeps script text out of the element tree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ASCII_WS = re.compile(r"[ \t\n\r\f\v]+")
_SIMPLE = re.compile(r"([a-zA-Z0-9_-]+)?((?:\.[a-zA-Z0-9_-]+|\[[^\]=]+=[^\]]*\])*)$")
_PART = re.compile(r"\.([a-zA-Z0-9_-]+)|\[([^\]=]+)=([^\]]*)\]")


@dataclass(frozen=True)
class Simple:
    tag: str | None
    classes: frozenset[str]
    attrs: tuple[tuple[str, str], ...]

    def matches(self, tag: str, attrs: dict[str, str], classes: frozenset[str]) -> bool:
        if self.tag and self.tag != tag:
            return False
        if not self.classes <= classes:
            return False
        return all(attrs.get(k) == v for k, v in self.attrs)


def parse_selector(text: str) -> tuple[Simple, ...]:
    """``'div[data-qa-id=x] span._1F5u3'`` into a chain of simple selectors."""
    chain = []
    for token in text.split():
        m = _SIMPLE.match(token)
        if not m:
            raise ValueError(f"unsupported selector {token!r}")
        classes, attrs = set(), []
        for cls, key, value in _PART.findall(m.group(2) or ""):
            if cls:
                classes.add(cls)
            else:
                attrs.append((key.strip(), value.strip().strip("\"'")))
        chain.append(Simple(m.group(1).lower() if m.group(1) else None, frozenset(classes), tuple(attrs)))
    return tuple(chain)


def normalize_text(text: str) -> str:
    """Collapse runs of ASCII white space and trim them; other spaces are kept."""
    return _ASCII_WS.sub(" ", text).strip(" \t\n\r\f\v")


@dataclass
class Field:
    """One value to extract: text of, or an attribute of, the first (or every) match."""

    name: str
    selector: str
    attribute: str | None = None
    every: bool = False
    chain: tuple[Simple, ...] = field(init=False)

    def __post_init__(self) -> None:
        self.chain = parse_selector(self.selector)


class _Extractor(HTMLParser):
    def __init__(self, fields: list[Field]):
        super().__init__(convert_charrefs=True)
        self.fields = fields
        self.stack: list[tuple[str, dict[str, str], frozenset[str]]] = []
        self.first: dict[str, str | None] = {f.name: None for f in fields if not f.every}
        self.every: dict[str, list[str]] = {f.name: [] for f in fields if f.every}
        self.capturing: list[tuple[str, int, list[str]]] = []
        self.done: set[str] = set()

    def _matches(self, chain: tuple[Simple, ...]) -> bool:
        tag, attrs, classes = self.stack[-1]
        if not chain[-1].matches(tag, attrs, classes):
            return False
        i = len(chain) - 2
        for anc in reversed(self.stack[:-1]):
            if i < 0:
                break
            if chain[i].matches(*anc):
                i -= 1
        return i < 0

    def handle_starttag(self, tag, attrs):
        amap = {k: (v if v is not None else "") for k, v in attrs}
        classes = frozenset(amap.get("class", "").split())
        self.stack.append((tag, amap, classes))
        for f in self.fields:
            if f.name in self.done or not self._matches(f.chain):
                continue
            if f.every:
                if f.attribute in amap:
                    self.every[f.name].append(amap[f.attribute])
                continue
            self.done.add(f.name)
            if f.attribute is not None:
                self.first[f.name] = amap.get(f.attribute)
            else:
                self.capturing.append((f.name, len(self.stack), []))
        if tag in VOID_TAGS:
            self._close_to(len(self.stack) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self._close_to(depth)
                return

    def _close_to(self, depth: int) -> None:
        """Pop elements until the stack has ``depth`` entries, ending their captures."""
        del self.stack[depth:]
        still = []
        for name, d, parts in self.capturing:
            if d > depth:
                self.first[name] = normalize_text("".join(parts))
            else:
                still.append((name, d, parts))
        self.capturing = still

    def handle_data(self, data):
        for _, _, parts in self.capturing:
            parts.append(data)

    def finish(self) -> None:
        self.close()
        self._close_to(0)


def extract(html: str | None, fields: list[Field]) -> dict[str, object]:
    """Values of ``fields`` in one page: a string (or None) per field, a list for ``every`` fields."""
    parser = _Extractor(fields)
    if html:
        parser.feed(html)
    parser.finish()
    return {**parser.first, **parser.every}
