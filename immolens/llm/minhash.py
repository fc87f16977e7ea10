"""Near-duplicate documents by the similarity of their word shingles.

Each text becomes its set of shingle hashes. The smallest hashes of a set, its
bottom-k sketch, come from one hash function, so similar sets retain many of the
same values. Inverted lists of the retained values bring documents together, the
sketch of their union estimates the similarity, and the full sets confirm it.

Texts with equal sets are one document from the start. A document that shares too
few of its retained values with any other can have no partner and is left out.
Within a list, a document is compared with all others at once, and not at all once
it belongs to the list's main group, so a list returns links that keep its groups
together, never all their pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.components import connected_components
from immolens.llm.documents import cut_lineage, read_table, whole_text

# Values retained to find documents without partners, and to estimate the similarity of two sets.
RETAINED = 32
COMPARED = 128
# The chance of missing a pair just similar enough, in each step that looks at a part of its values.
MISSED = 1e-6
# Shingles in memory at once; longer lists are compared in blocks of half as many.
SHINGLES_AT_ONCE = 8 << 20
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    """Hashes of the words met so far; starts anew when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str, size: int, words: Callable[[bytes], int]) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, in ascending order.

    Only A-Z are lower-cased and only ASCII white space parts words. A shorter
    text is one run; one without words has none.
    """
    found = text.encode().lower().split()
    hashes = np.fromiter(map(words, found), np.uint64, len(found))
    size = min(size, len(found))
    runs = np.zeros(len(found) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * np.uint64(0xBF58476D1CE4E5B9))


def fewest_shared(values: int, percent: int) -> int:
    """How many of ``values`` sampled ones two similar sets share, but for a chance of MISSED."""
    share, chance = percent / 100, 0.0
    for shared in range(values + 1):
        chance += math.comb(values, shared) * share**shared * (1 - share) ** (values - shared)
        if chance > MISSED:
            return shared
    return values


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets at least ``percent`` similar that connect all such pairs."""
    sizes = np.array([len(values) for values in sets])
    values, at, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, ends = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes)
    common = holders[at] > 1
    possible = 100 * np.bincount(owner[common], minlength=len(sets)) >= percent * sizes
    if np.count_nonzero(possible) < 2:
        return []

    def index(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(at[entries], kind="stable")
        return owner[entries][order], np.searchsorted(at[entries][order], np.arange(len(values) + 1))

    def count_shared(row: int, most: int | None, lists: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        mine = at[ends[row] - sizes[row] : ends[row]][:most]
        rows, starts = lists
        return np.bincount(np.concatenate([rows[starts[v] : starts[v + 1]] for v in mine]), minlength=len(sets))

    wanted = possible[owner] & common
    retained = np.arange(len(owner)) - (ends - sizes)[owner] < COMPARED
    of_sketches, of_sets = index(np.flatnonzero(wanted & retained)), index(np.flatnonzero(wanted))
    sketches = np.full((len(sets), COMPARED), np.iinfo(np.int64).max)
    sketches[owner[retained], (np.arange(len(owner)) - (ends - sizes)[owner])[retained]] = at[retained]
    # Up to its last retained value a sketch knows its whole set; a complete one knows it to the end.
    known = np.where(sizes > COMPARED, sketches[:, -1], len(values))

    links, group = [], np.arange(len(sets))
    central = np.bincount(owner, holders[at], len(sets)) / np.maximum(sizes, 1)
    rows = [row for row in np.argsort(-central, kind="stable") if possible[row]]
    for row in rows:
        if row != rows[0] and group[row] == group[rows[0]]:
            continue
        shared = count_shared(row, COMPARED, of_sketches)
        near = (shared > 0) & (group != group[row])
        if not near.any():
            continue
        others = np.flatnonzero(near)
        upto = np.minimum(known[others], known[row])
        union = np.searchsorted(sketches[row], upto, "right") + (sketches[others] <= upto[:, None]).sum(1) - shared[others]
        # Five standard deviations below the bar; nothing is estimated where both sets are known whole.
        bar = percent / 100
        slack = np.where(upto < len(values), 5 * np.sqrt(bar * (1 - bar) / union), 1e-9)
        others = others[shared[others] >= (bar - slack) * union]
        if len(others):
            shared = count_shared(row, None, of_sets)[others]
            others = others[100 * shared >= percent * (sizes[others] + sizes[row] - shared)]
            joined, first = np.unique(group[others], return_index=True)
            links += [(row, other) for other in others[first]]
            group[np.isin(group, joined)] = group[row]
    return links


def group_similar_documents(
    documents: DataFrame,
    percent: int = 80,
    shingle: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingles_at_once: int = SHINGLES_AT_ONCE,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of shingles share at least ``percent`` of
    their union; ``component_id`` is the smallest id that links lead to.

    - A NULL text counts as empty. Texts without words are linked with nothing.
    - NULL ids take part but never name a component unless it has no other id.
    - Rows that repeat an id are documents of their own; other columns are not read.
    - An empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes().__getitem__
        for batch in batches:
            sets = [shingle_set(text, shingle, words) for text in batch.pop("text")]
            yield batch.assign(
                n_shingles=[len(values) for values in sets],
                digest=[hashlib.md5(values.tobytes()).digest() for values in sets],
                retained=[values[:RETAINED].view(np.int64) for values in sets],
            )

    sketched = cut_lineage(
        texts.mapInPandas(sketch, f"doc_id {id_type}, row long, n_shingles long, digest binary, retained array<long>")
    )
    # One row for all documents with the same set, standing for them from here on.
    distinct = sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.min("row").alias("row"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("retained").alias("retained"),
    )
    distinct = cut_lineage(distinct)

    entries = distinct.select("row", "n_shingles", F.posexplode("retained").alias("place", "value"))
    lists = entries.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    enough = F.when(F.col("n_shingles") > RETAINED, fewest_shared(RETAINED, percent)).otherwise(
        F.ceil(F.col("n_shingles") * percent / 100)
    )
    # A similar pair shares one of the smallest values of its union but for a chance of MISSED.
    smallest = min(RETAINED, math.ceil(math.log(MISSED) / math.log(1 - percent / 100))) if percent < 100 else 1
    possible = cut_lineage(
        entries.join(lists, "value")
        .groupBy("row", "n_shingles")
        .agg(F.count("*").alias("shared"), F.collect_list(F.when(F.col("place") < smallest, F.col("value"))).alias("values"))
        .where(F.col("shared") >= enough)
    )

    # Lists of the same documents are compared once; long ones in pairs of blocks.
    members = possible.select("row", "n_shingles", F.explode("values").alias("value"))
    lists = members.groupBy("value").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.bit_xor("row").alias("who")
    )
    lists = lists.where("n > 1").groupBy("n", "shingles", "who").agg(F.min("value").alias("value"))
    lists = lists.select("value", F.ceil(2 * F.col("shingles") / shingles_at_once).alias("blocks"))
    lists = lists.withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    mine = F.pmod("row", "blocks")
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.xxhash64("value", F.least(mine, other), F.greatest(mine, other)),
    )
    meetings = members.join(lists, "value").select("row", F.explode(meetings).alias("meeting"), "n_shingles")
    meetings = cut_lineage(meetings.groupBy("row").agg(F.collect_list("meeting").alias("meetings"), F.first("n_shingles").alias("n")))
    compared = meetings.agg(F.sum(F.size("meetings") * F.col("n"))).first()[0] or 0
    tasks = 1 + 8 * compared // shingles_at_once

    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes().__getitem__
        for batch in batches:
            yield pd.DataFrame(
                {"meetings": batch["meetings"], "values": [shingle_set(text, shingle, words).tobytes() for text in batch["text"]]}
            )

    def link(task: pd.DataFrame) -> pd.DataFrame:
        links = []
        for values in task.groupby("meeting")["values"]:
            stored = values[1].drop_duplicates().tolist()
            if len(stored) > 1:
                found = link_sets([np.frombuffer(value, np.uint64) for value in stored], percent)
                links += [[hashlib.md5(stored[i]).digest() for i in pair] for pair in found]
        return pd.DataFrame(links, columns=["a", "b"])

    sets = texts.join(meetings, "row").select("text", "meetings").mapInPandas(read_sets, "meetings array<long>, values binary")
    links = (
        sets.select(F.explode("meetings").alias("meeting"), "values")
        .groupBy(F.pmod("meeting", F.lit(tasks)).alias("task"))
        .applyInPandas(link, "a binary, b binary")
    )

    groups = connected_components(links).withColumnRenamed("node", "digest")
    rooted = distinct.select("digest", "first_id").join(groups, "digest", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "digest"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(named, "root").select("digest", "component_id")
    return sketched.join(names, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def similar_groups_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of at least 85% similar ones they belong to; its first one is kept."""
    groups = group_similar_documents(read_table(spark, tables_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
