"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are joined by hash with those of the benchmark. A
window counts only if its slots agree with the rest of the match: one value of
the question stands for one value of the document throughout an occurrence.
Questions of which the template says nothing are found by their plain words.
In scripts without spaces every character is a word.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.documents import cut_lineage, read_table, row_key, whole_text

WINDOW, LEAST_SHARE = 5, 0.8
# A window of placeholders alone says nothing.
LEAST_LITERALS = 2
# Up to this many benchmark windows (8 bytes each) travel to the tasks, which then return only windows found there.
MOST_SHIPPED = 4_000_000

# Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese characters, which no space parts.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"\d+(?:[.,:]\d+)*|[^\W\d_{UNSPACED}]+|[^\W\d_]")
SPACED_WORDS = re.compile(r"\d+(?:[.,:]\d+)*|[^\W\d_]+")
# Shorter questions are found only as a whole text; their words are too common elsewhere.
LEAST_WORDS = 3
UNITS = frozenset(
    "mm cm m km mg g kg t ml l s min h mph kmh inch inches foot feet yard yards mile miles ounce ounces pound pounds "
    "gram grams kilogram kilograms meter meters metre metres kilometer kilometers litre litres liter liters second "
    "seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros".split()
)
NUMBER, NAME, UNIT = (xxhash.xxh64_intdigest(f"<{kind}>") for kind in ("number", "name", "unit"))


def find_words(text: str) -> list[str]:
    """Words and numbers; the simpler pattern says the same of Latin-1 texts, and sooner."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return SPACED_WORDS.findall(text)


class _Words(dict):
    """Template hash of each word met, its kind in the last two bits: literal, slot, or a unit if a number goes before it."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        literal = xxhash.xxh64_intdigest(word.lower())
        if word[0].isdigit():
            found, kind = NUMBER, 1
        elif word.lower() in UNITS:
            found, kind = literal, 2
        else:
            found, kind = (NAME, 1) if word[0].isupper() else (literal, 0)
        self[word] = found = found & ~3 | kind
        return found


KNOWN = _Words()


def _mix(hashes: np.ndarray, size: int, start: int = 0) -> np.ndarray:
    """One hash for each window of ``size`` words; another ``start`` gives other hashes."""
    mixed = np.full(len(hashes) - size + 1, start, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def plain_windows(words: list[str], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each window of the lower-cased words."""
    if len(words) < size or size < LEAST_WORDS and len(words) != size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = _mix(np.array([xxhash.xxh64_intdigest(word.lower()) for word in words], np.uint64), size, start=size)
    return np.arange(len(mixed)), mixed.view(np.int64)


def template_windows(text: str, size: int = WINDOW) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The words, whether each is a slot, and first word and hash of each telling window."""
    words = find_words(text)
    if len(words) < size:
        return words, np.zeros(len(words), bool), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(KNOWN.__getitem__, words), np.uint64, len(words))
    kinds = hashes & np.uint64(3)
    hashes ^= kinds
    measured = np.concatenate([[False], (kinds[1:] == 2) & (hashes[:-1] == NUMBER & ~3)])
    hashes[measured] = UNIT
    slots = (kinds == 1) | measured
    mixed = _mix(hashes, size)
    literals = np.zeros(len(mixed), np.int8)
    for i in range(size):
        literals += ~slots[i : i + len(mixed)]
    telling = np.flatnonzero(literals >= LEAST_LITERALS)
    return words, slots, telling, mixed[telling].view(np.int64)


def _windows(texts: DataFrame, plain: list[int] | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """``key``, ``at``, ``window`` and slot values of the texts' windows, or of those in sorted ``wanted``.

    ``plain`` has the sizes of the plain windows to add, whose slots are NULL. Without it, texts without
    a telling window get plain ones, of all their words if they are fewer than a window. ``size`` is
    that of a plain window, and 0 for others.
    """

    def among(at: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if wanted is None or not len(window):
            return at, window
        found = wanted[np.minimum(np.searchsorted(wanted, window), len(wanted) - 1)] == window
        return at[found], window[found]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes, slots, sizes = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                words, is_slot, at, window = template_windows(text)
                own = [] if len(at) or not words else [min(WINDOW, len(words))]
                at, window = among(at, window)
                rows += [row] * len(at)
                places.append(at)
                hashes.append(window)
                slots += [[words[j] for j in range(i, i + WINDOW) if is_slot[j]] for i in at.tolist()]
                sizes += [0] * len(at)
                for size in own if plain is None else plain:
                    at, window = among(*plain_windows(words, size))
                    rows += [row] * len(at)
                    places.append(at)
                    hashes.append(window)
                    slots += [None] * len(at)
                    sizes += [size] * len(at)
            if rows:
                columns = {
                    "key": batch.column("key").take(pa.array(rows)),
                    "at": pa.array(np.concatenate(places), pa.int32()),
                    "window": pa.array(np.concatenate(hashes), pa.int64()),
                    "slots": pa.array(slots, pa.list_(pa.string())),
                    "size": pa.array(sizes, pa.int32()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(read, "key string, at int, window long, slots array<string>, size int")


def _agreeing(matches: list[tuple[int, int, list[str], list[str]]], offset: int | None) -> set[int]:
    """The places of a question that are matched with slots that agree.

    Each value of the question stands for the value it is most often matched with, nearest to
    ``offset`` if there is one.
    """
    seen: dict[str, Counter] = defaultdict(Counter)
    nearest: dict[str, int] = {}
    apart = [0 if offset is None else abs(match[0] - offset) for match in matches]
    for i in sorted(range(len(matches)), key=apart.__getitem__):
        for value, other in zip(*matches[i][2:]):
            if nearest.setdefault(value, apart[i]) == apart[i]:
                seen[value][other] += 1
    stands_for = {value: min(others, key=lambda o: (-others[o], o)) for value, others in seen.items()}
    return {
        place
        for _, place, question, answer in matches
        if all(stands_for[value] == other for value, other in zip(question, answer))
    }


def agreeing_windows(
    questions: list[list[str]], answers: list[list[str]], places: list[int], offsets: list[int | None]
) -> int:
    """How many places of a question are matched with slots that agree, in the occurrence that has most.

    An offset tells how much further on the document has a place than the question; matches of
    one occurrence have about the same. Those without slots have none and agree with every occurrence.
    """
    always = {place for place, offset in zip(places, offsets) if offset is None}
    matches = sorted(
        (match for match in zip(offsets, places, questions, answers) if match[0] is not None), key=lambda match: match[:2]
    )
    # A question whose parts lie far apart is one occurrence too.
    best, most = len(always | _agreeing(matches, None)), len(set(places))
    reach, at = max(places) - min(places) + WINDOW, [match[0] for match in matches]
    for offset, _ in Counter(at).most_common():
        if best == most:
            break
        near = matches[bisect_left(at, offset - reach) : bisect_right(at, offset + reach)]
        best = max(best, len(always | _agreeing(near, offset)))
    return best


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    least_share: float = LEAST_SHARE,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_shipped: int = MOST_SHIPPED,
) -> DataFrame:
    """``row_key``, ``item_id`` and ``share`` for each document that holds a benchmark item.

    ``share`` is the part of the item's windows that the document has with slots
    that agree, at least ``least_share``. ``benchmark`` has ``item_id`` and ``text``.

    - NULL and empty items and documents match nothing. Items of three or four words are found where
      these stand in a row; those of one or two words only in a text that has no others.
    - Items of which no five words in a row have two that are no number, name or unit, such as
      titles and sums, are found only with the same words, in any case.
    - Rows that repeat id and text share a ``row_key``; repeated items are found each.
    - Without benchmark rows nothing is found.
    """
    items = cut_lineage(
        _windows(benchmark.select(F.to_json(F.struct("item_id", F.md5(whole_text()))).alias("key"), whole_text().alias("text")).distinct())
    )
    distinct = items.select("window").distinct()
    shipped = distinct.limit(most_shipped + 1).toPandas()["window"].to_numpy(np.int64)
    texts = documents.select(row_key(id_column, text_column).alias("key"), whole_text(text_column).alias("text"))
    # A benchmark beyond the bound is joined with all windows instead.
    found = _windows(
        texts if len(shipped) else texts.limit(0),
        [row.size for row in items.where("size > 0").select("size").distinct().collect()],
        np.sort(shipped) if len(shipped) <= most_shipped else None,
    )

    sizes = items.groupBy("key").agg(F.countDistinct("at").alias("windows"))
    asked = items.join(sizes, "key").select(
        "window", F.col("key").alias("item"), "windows", F.col("at").alias("place"), F.col("slots").alias("question")
    )
    agree = F.pandas_udf(
        lambda matches: matches.map(
            lambda rows: agreeing_windows(
                *([row[name] for row in rows] for name in ("question", "slots", "place", "offset"))
            )
        ).astype("int64"),
        "long",
    )
    offset = F.when(F.size("slots") > 0, F.col("at") - F.col("place")).alias("offset")
    return (
        found.join(asked, "window")
        .groupBy("key", "item", "windows")
        .agg(F.collect_set(F.struct("place", "question", "slots", offset)).alias("matches"))
        .where(F.size(F.array_distinct(F.transform("matches", lambda m: m["place"]))) >= least_share * F.col("windows"))
        .withColumn("share", agree("matches") / F.col("windows"))
        .where(F.col("share") >= least_share)
        .select(F.col("key").alias("row_key"), F.get_json_object("item", "$.item_id").alias("item_id"), "share")
    )


def leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    documents = read_table(spark, tables_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, tables_dir, "benchmark"))
    keys = documents.select("doc_id", row_key().alias("row_key"))
    return keys.join(leaks, "row_key").select("doc_id", F.col("item_id").cast("long").alias("item_id"), "share")
