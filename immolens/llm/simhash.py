"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has the majority bits of its shingles' hashes. Two
documents are linked when few bits of their fingerprints differ. Close ones agree
in at least one of a few fixed parts of their bits, so the distinct fingerprints
are dealt out by each part: a fixed number of copies at any size. Those that
share a part are parted further by their Hamming distance from vantage points,
over several shards if they are many, and then within each shard. By the
triangle inequality only fingerprints near a boundary can have a partner beyond
it, and just those are looked up on the other side as well, so every close pair
meets. A shard returns links that keep its groups together, never all pairs of a
group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.components import connected_components
from immolens.llm.documents import cut_lineage, read_table, whole_text

# Fingerprints in a shard, and how many of each shard the tree is fitted on.
SHARD_SIZE = 200_000
SAMPLED_PER_SHARD = 64
# Groups this small are compared at once.
LEAF_SIZE = 512


def fingerprint(text: str, shingle: int) -> int:
    """64 majority bits over the hashes of all runs of ``shingle`` words, repeats included.

    Only A-Z are lower-cased and only ASCII white space parts words. A shorter
    text is one shingle; one without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 10_000):
        ones += np.unpackbits(hashes[i : i + 10_000].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _distance(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x ^ point)


def choose_vantage(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A point and radius that part ``points`` with few of them near the boundary.

    None if all tried points have the same distance to all others.
    """
    best = None
    tried = points[:: max(1, len(points) // 8)][:8]
    sample = points[:: max(1, len(points) // 4096)]
    for vantage in tried:
        within = np.cumsum(np.bincount(_distance(sample, vantage), minlength=65)) / len(sample)
        for radius in range(64):
            smaller = min(within[radius], 1 - within[radius])
            if smaller > 0:
                near = within[min(64, radius + reach)] - (within[radius - reach] if radius >= reach else 0)
                # Copies made at the boundary against how evenly it parts.
                cost = (1 + near) / smaller ** 0.25
                if best is None or cost < best[0]:
                    best = cost, vantage, radius
    return best and best[1:]


def _sides(points: np.ndarray, guest: np.ndarray, vantage: np.uint64, radius: int, reach: int):
    """For each side of a boundary: which points go there, and which of those only look for partners.

    A point at home inside looks outside too if it is near; the other way round
    is not needed, since a pair has to meet once.
    """
    distance = _distance(points, vantage).astype(int)
    inside = distance <= radius
    go_in = np.where(guest, distance <= radius + reach, inside)
    go_out = np.where(guest | inside, distance > radius - reach, True)
    yield go_in, guest[go_in]
    yield go_out, (guest | inside)[go_out]


def fit_tree(sample: np.ndarray, shards: int, reach: int) -> tuple | int:
    """Nested ``(vantage, radius, inside, outside)``, with about ``shards`` numbered leaves."""
    numbers = iter(range(len(sample) + 1))
    most = max(1, len(sample) // max(1, shards))

    def part(points: np.ndarray) -> tuple | int:
        chosen = choose_vantage(points, reach) if len(points) > most and shards > 1 else None
        if chosen is None:
            return next(numbers)
        inside = _distance(points, chosen[0]) <= chosen[1]
        return (*chosen, part(points[inside]), part(points[~inside]))

    return part(np.unique(sample))


def deal_out(points: np.ndarray, tree: tuple | int, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard number, points and guest flags for each shard that some of ``points`` go to."""
    waiting = [(tree, points, np.zeros(len(points), bool))]
    while waiting:
        node, points, guest = waiting.pop()
        if not len(points):
            continue
        if not isinstance(node, tuple):
            yield node, points, guest
            continue
        vantage, radius, *below = node
        for side, (go, guests) in zip(below, _sides(points, guest, vantage, radius, reach)):
            waiting.append((side, points[go], guests))


def link_shard(points: np.ndarray, guest: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all points at most ``reach`` bits apart, one of them at home here.

    Within a group compared at once, each point is linked to the first one it is
    close to and to the first ones of its other partners, so links stay few.
    """
    waiting = [(points, guest)]
    while waiting:
        points, guest = waiting.pop()
        home = points[~guest]
        if not len(home):
            continue
        chosen = choose_vantage(home, reach) if len(home) > LEAF_SIZE else None
        if chosen:
            for go, guests in _sides(points, guest, *chosen, reach):
                waiting.append((points[go], guests))
            continue
        for i in range(0, len(points), LEAF_SIZE):
            block = points[i : i + LEAF_SIZE]
            close = np.zeros((len(block), len(home)), bool)
            for j in range(0, len(home), 1 << 16):
                close[:, j : j + (1 << 16)] = _distance(block[:, None], home[None, j : j + (1 << 16)]) <= reach
            partners = close.sum(1)
            rows = np.flatnonzero(partners > ~guest[i : i + LEAF_SIZE])
            if len(rows):
                yield from _thin_out(block[rows], home, close[rows])


def _thin_out(block: np.ndarray, home: np.ndarray, close: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fewer links that connect the same points as ``close`` does.

    Rows take the smallest label among their partners and partners the smallest of
    their rows, until nothing changes; then each point is linked to its label.
    """
    columns = np.flatnonzero(close.any(0))
    close, home = close[:, columns], home[columns]
    labels = home.copy()
    while True:
        of_rows = np.where(close, labels, np.uint64(2**64 - 1)).min(1)
        new = np.minimum(labels, np.where(close, of_rows[:, None], np.uint64(2**64 - 1)).min(0))
        if (new == labels).all():
            break
        labels = new
    yield block, of_rows
    yield home, labels


def shared_parts(reach: int, fingerprint: str = "fingerprint") -> Column:
    """Numbers of which two fingerprints at most ``reach`` bits apart have one in common.

    The bits are cut into ``reach`` + 1 parts. Fewer differing bits than parts leave one part the same.
    """
    ends = [64 * i // (reach + 1) for i in range(reach + 2)]
    parts = [
        F.xxhash64(F.lit(start), F.shiftrightunsigned(F.shiftleft(F.col(fingerprint), 64 - end), 64 - end + start))
        for start, end in zip(ends, ends[1:])
    ]
    return F.array(*parts)


def deal_fingerprints(fingerprints: DataFrame, reach: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``shard``, ``part``, ``fingerprint`` and ``guest``: every fingerprint once for each of its parts.

    A part that more than ``shard_size`` fingerprints share is dealt out over
    shards of its own by a vantage-point tree, fitted on about 64 of them for each shard.
    """
    dealt = fingerprints.select("fingerprint", F.explode(shared_parts(reach)).alias("part"))
    sizes = dealt.groupBy("part").agg(F.count("*").alias("n"))
    shards = max(1, -(-fingerprints.count() * (reach + 1) // shard_size))
    small = dealt.withColumn("shard", F.pmod("part", F.lit(shards))).withColumn("guest", F.lit(False))
    # At most reach + 1 in shard_size fingerprints can make a part this large.
    large = sizes.where(F.col("n") > shard_size).toPandas()
    if large.empty:
        return small.select("shard", "part", "fingerprint", "guest")

    crowded = F.broadcast(fingerprints.sparkSession.createDataFrame(large[["part"]], "part long"))
    sample = dealt.join(crowded, "part").sample(min(1.0, SAMPLED_PER_SHARD / shard_size), seed=1).toPandas()
    trees, first = {}, shards
    for part, n in zip(large["part"], large["n"]):
        points = sample.loc[sample["part"] == part, "fingerprint"].to_numpy(np.int64).view(np.uint64)
        trees[part] = first, fit_tree(points, -(-n // shard_size), reach)
        first += max(1, len(points))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in batch.groupby("part"):
                first, tree = trees[part]
                for leaf, points, guest in deal_out(rows["fingerprint"].to_numpy(np.int64).view(np.uint64), tree, reach):
                    yield pd.DataFrame({"shard": first + leaf, "part": part, "fingerprint": points.view(np.int64), "guest": guest})

    parted = dealt.join(crowded, "part", "left_semi").mapInPandas(deal, "shard long, part long, fingerprint long, guest boolean")
    return small.join(crowded, "part", "left_anti").select("shard", "part", "fingerprint", "guest").unionByName(parted)


def link_fingerprints(fingerprints: DataFrame, reach: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most ``reach`` bits apart."""

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("part")
        points, guest = shard["fingerprint"].to_numpy(np.int64).view(np.uint64), shard["guest"].to_numpy()
        links = [np.empty((0, 2), np.uint64)]
        for start, end in whole_parts(shard["part"].to_numpy()):
            for pair in link_shard(points[start:end], guest[start:end], reach):
                links.append(np.stack(pair, 1)[pair[0] != pair[1]])
        return pd.DataFrame(np.concatenate(links).view(np.int64), columns=["a", "b"]).drop_duplicates()

    return deal_fingerprints(fingerprints, reach, shard_size).groupBy("shard").applyInPandas(link, "a long, b long")


def whole_parts(parts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of runs of sorted ``parts`` that are compared at once: many small parts, or one large one."""
    ends = np.append(np.flatnonzero(np.diff(parts)) + 1, len(parts))
    start = 0
    while start < len(parts):
        # The last end within reach, or else the end of the part that begins here.
        last = np.searchsorted(ends, start + LEAF_SIZE, "right") - 1
        end = ends[last] if last >= 0 and ends[last] > start else ends[last + 1]
        yield start, end
        start = end


def group_near_copies(
    documents: DataFrame,
    shingle: int = 3,
    most_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every document.

    Documents are linked when at most ``most_bits`` bits of their fingerprints
    differ; ``component_id`` is the smallest id that links lead to.

    - A NULL text counts as empty. All texts without words share fingerprint zero.
    - NULL ids take part but never name a component unless it has no other id.
    - Rows that repeat an id are documents of their own; other columns are not read.
    """
    mark = F.pandas_udf(lambda texts: texts.map(lambda text: fingerprint(text, shingle)).astype("int64"), "long")
    marked = cut_lineage(
        documents.select(F.col(id_column).alias("doc_id"), mark(whole_text(text_column)).alias("fingerprint"))
    )
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), most_bits, shard_size))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of near copies they belong to."""
    groups = group_near_copies(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
