"""A SentencePiece BPE model inside a task: normalisation, merges and decoding.

The text is normalised through the model's compiled character map, longest
match first, keeping for each normalised byte the source byte it came from.
It is then cut into units that no piece can cross, so each distinct unit is
merged once and remembered.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
REMEMBERED_UNITS = 200_000
SHORT_UNIT = 64
NEVER = float("-inf")


def read_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        value = message[at : at + size]
        at += size
        yield key >> 3, struct.unpack("<f", value)[0] if kind == 5 else value


class CharacterMap:
    """A compiled map of byte sequences to replacements: a double-array trie, then the replacement texts."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size :]
        starts = [byte for byte in range(256) if self.longest(bytes([byte]), 0, True)]
        self.starts = re.compile(b"[" + re.escape(bytes(starts)) + b"]") if starts else None

    def longest(self, text: bytes, at: int, any_path: bool = False) -> tuple[int, bytes] | bool | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``.

        With ``any_path``, whether any entry begins with this text.
        """
        if not self.units:
            return None
        found = None
        unit = self.units[0]
        node = (unit >> 10) << ((unit & 0x200) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                return found
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit >> 8 & 1:
                begin = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[begin : self.texts.index(b"\0", begin)]
        return True if any_path else found


class PieceModel:
    """Encodes and decodes texts as the model's own library does, without sampling."""

    def __init__(self, model: bytes):
        fields = list(read_fields(model))
        pieces = [{3: NORMAL} | dict(read_fields(value)) for number, value in fields if number == 1]
        trainer = dict(read_fields(next((value for number, value in fields if number == 2), b"")))
        normalizer = dict(read_fields(next((value for number, value in fields if number == 3), b"")))
        kinds = {piece[3] for piece in pieces}
        if trainer.get(3) != 2 or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE} or BYTE not in kinds:
            raise ValueError("only BPE models with byte fallback and without own symbols are supported")
        if normalizer.get(4, 1) or not normalizer.get(5, 1) or trainer.get(24):
            raise ValueError("only models that keep and mark all white space are supported")
        texts = [piece[1].decode() for piece in pieces]
        self.ids = {text: i for i, text in enumerate(texts) if pieces[i][3] == NORMAL}
        self.scores = {text: pieces[i].get(2, 0.0) for text, i in self.ids.items()}
        self.bytes = {int(texts[i][3:5], 16): i for i in range(len(texts)) if pieces[i][3] == BYTE}
        self.begin, self.end = trainer.get(41, 1), trainer.get(42, 2)
        self.prefix = SPACE if normalizer.get(3, 1) else ""
        self.map = CharacterMap(normalizer.get(2, b""))

        # What an id stands for in the decoded text; a space mark is one byte of it.
        self.surface = [b""] * len(texts)
        for text, i in self.ids.items():
            self.surface[i] = text.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.surface[0] = self.surface[0] or b" \xe2\x81\x87 "
        self.widths = np.array([len(surface) for surface in self.surface])
        self.widths[[self.begin, self.end]] = 0

        # Merges cross neither a space after a word nor a character that longer pieces lack.
        longer = [text for text in self.ids if len(text) > 1]
        alone = "".join(c for c in "\n\r\t" if not any(c in text for text in longer))
        if any(SPACE in text.lstrip(SPACE) for text in longer):
            self.units = re.compile("(?s).+")
        else:
            self.units = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone or SPACE}]")
        self.known = _Units(self)

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text with mapped characters and marked spaces, and each byte's place in the source.

        The places are None where they follow from the widths of the pieces.
        """
        source = text.encode()
        if SPACE not in text and not (self.map.starts and self.map.starts.search(source)):
            return self.prefix * bool(text) + text.replace(" ", SPACE), None
        out, places, at = [self.prefix.encode()] * bool(text), [np.zeros(len(self.prefix.encode()), int)] * bool(text), 0
        mark = SPACE.encode()
        while at < len(source):
            size, new = self.map.longest(source, at) or (0, b"")
            if not size:
                size = next((n for n in (1, 2, 3) if at + n == len(source) or source[at + n] & 0xC0 != 0x80), 4)
                new = source[at : at + size]
            new = new.replace(b" ", mark)
            out.append(new)
            places.append(np.full(len(new), at))
            at += size
        return b"".join(out).decode(), np.concatenate([*places, [len(source)]])

    def merge(self, unit: str) -> list[int]:
        """Ids of a unit: the best-scored neighbours are joined first, the leftmost of equals."""
        ids: list[int] = []
        for part in self._merge_short(unit) if len(unit) <= SHORT_UNIT else self._merge_long(unit):
            known = self.ids.get(part)
            ids.extend([self.bytes[byte] for byte in part.encode()] if known is None else [known])
        return ids

    def _merge_short(self, unit: str) -> list[str]:
        parts, score = list(unit), self.scores.get
        joined = [score(a + b, NEVER) for a, b in zip(unit, unit[1:])]
        while joined and (best := max(joined)) != NEVER:
            i = joined.index(best)
            parts[i] += parts.pop(i + 1)
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def _merge_long(self, unit: str) -> list[str]:
        # The same joins from a queue, for texts without spaces whose length must not count squared.
        parts, scores = list(unit), self.scores
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue = [(-scores[a + b], i, i + 1, 2) for i, (a, b) in enumerate(zip(unit, unit[1:])) if a + b in scores]
        heapq.heapify(queue)
        while queue:
            _, left, right, size = heapq.heappop(queue)
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != size:
                continue
            parts[left] += parts[right]
            parts[right] = ""
            following = after[left] = after[right]
            if following < len(parts):
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < len(parts) and (pair := parts[a] + parts[b]) in scores:
                    heapq.heappush(queue, (-scores[pair], a, b, len(pair)))
        return [part for part in parts if part]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with begin and end, and the source byte at which each id's span starts.

        A span ends where the next one starts, the last at the end of the text.
        """
        normal, places = self.normalize(text)
        packed = b"".join(map(self.known.__getitem__, self.units.findall(normal)))
        ids = np.frombuffer(struct.pack("<I", self.begin) + packed + struct.pack("<I", self.end), "<u4")
        widths = self.widths[ids]
        if places is None:
            starts = np.maximum(np.cumsum(widths) - widths - len(self.prefix), 0)
        else:
            marks = np.array([self.surface[i].count(b" ") for i in ids]) * (len(SPACE.encode()) - 1)
            starts = places[np.cumsum(widths + marks) - widths - marks]
        return ids, starts.astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; begin and end have none, and the space put first is taken off."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return text[bool(self.prefix) and text[:1] == b" " :].decode(errors="replace")


class _Units(dict):
    """Packed ids of the units met so far; starts anew when full, so memory stays bounded."""

    def __init__(self, model: PieceModel):
        self.merge = model.merge

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED_UNITS:
            self.clear()
        ids = self.merge(unit)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(unit) < 100:
            self[unit] = packed
        return packed
