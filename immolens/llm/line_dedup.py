"""Removal of passages that repeat across documents, by winnowing over lines.

A gram is a stretch of whole lines of at least ``shortest`` words. Of the grams
within every stretch of ``certain`` words, the one with the smallest hash is the
stretch's fingerprint. Equal stretches choose equal fingerprints, so a repeat of
``certain`` words is always found, while most lines are never looked up. Each
fingerprint is joined to its first occurrence only, the match is extended line
by line both ways, and the later run is removed.

The first text with a fingerprint may share only part of what two later ones
have in common. So the stretches of ``certain`` words around repeated
fingerprints are joined to their own first occurrence in the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.documents import cut_lineage, read_table, row_key, whole_text

SHORTEST, CERTAIN = 25, 50
MIX, BITS = 0x9E3779B97F4A7C15, 2**64 - 1


def hash_runs(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of lines; equal runs have equal ones, wherever they stand."""
    # Sums of lines times powers of an odd number; a run's own powers start at its first line.
    powers = np.cumprod(np.full(len(lines), MIX, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines * powers)])
    inverse = np.cumprod(np.full(len(lines), pow(MIX, -1, BITS + 1), np.uint64))
    return (sums[ends] - sums[starts]) * inverse[starts]


def choose_fingerprints(lines: np.ndarray, words: np.ndarray, shortest: int, certain: int) -> dict[int, int]:
    """First line and hash of the chosen grams of a text, given its lines' hashes and word counts.

    Grams and stretches start at lines with words, so each has few of them however many blank lines it spans.
    """
    filled = np.flatnonzero(words)
    if not len(filled):
        return {}
    before = np.concatenate([[0], np.cumsum(words)])
    # Past the last line of the gram, and of the stretch, that starts at each of these lines.
    gram_end = np.searchsorted(before, before[filled] + shortest)
    stretch_end = np.searchsorted(before, before[filled] + certain)
    # A text too short for a stretch is one by itself.
    stretch_end[0] = min(stretch_end[0], len(lines))
    hashes = hash_runs(lines, filled, np.minimum(gram_end, len(lines))).tolist()
    gram_end = gram_end.tolist()
    chosen: dict[int, int] = {}
    for start in np.flatnonzero(stretch_end <= len(lines)).tolist():
        last = start
        while last < len(filled) and gram_end[last] <= stretch_end[start]:
            last += 1
        if last > start:
            best = min(range(start, last), key=hashes.__getitem__)
            chosen[int(filled[best])] = hashes[best]
    return chosen


def stretches_around(
    lines: np.ndarray, words: np.ndarray, repeated: np.ndarray, shortest: int, certain: int
) -> tuple[np.ndarray, np.ndarray]:
    """First line and hash of the stretches that hold a gram which starts at one of the ``repeated`` lines, in order.

    A stretch is the shortest one of ``certain`` words from a line onwards or back from it. Those
    within a run of at least ``certain`` words cover all of its lines.
    """
    before = np.concatenate([[0], np.cumsum(words)])
    onwards = np.searchsorted(before, before[:-1] + certain)
    back = np.searchsorted(before, before[1:] - certain, side="right") - 1
    places = np.arange(len(lines))
    starts, ends = np.concatenate([places, back]), np.concatenate([onwards, places + 1])
    within = (starts >= 0) & (ends <= len(lines))
    starts, ends = np.unique(np.stack([starts[within], ends[within]]), axis=1)
    gram_ends = np.append(np.searchsorted(before, before[repeated] + shortest), len(lines) + 1)
    holds = gram_ends[np.searchsorted(repeated, starts)] <= ends
    starts, ends = starts[holds], ends[holds]
    return starts, hash_runs(lines, starts, ends)


def extend(later: np.ndarray, at: int, first: np.ndarray, first_at: int) -> tuple[int, int]:
    """The lines of ``later`` around ``at``, end exclusive, that equal those of ``first`` around ``first_at``."""
    back, ahead = min(at, first_at), min(len(later) - at, len(first) - first_at)
    differ = np.flatnonzero(later[at - back : at][::-1] != first[first_at - back : first_at][::-1])
    start = at - (int(differ[0]) if len(differ) else back)
    differ = np.flatnonzero(later[at : at + ahead] != first[first_at : first_at + ahead])
    return start, at + (int(differ[0]) if len(differ) else ahead)


def extend_all(places: list[dict[str, int]], later: np.ndarray, first: np.ndarray) -> list[dict[str, int]]:
    """The distinct runs that ``later`` shares with ``first`` around matched places, given in order."""
    runs, ends = [], {}
    for place in places:
        at, first_at = place["at"], place["first_at"]
        # Places of one run lie equally far apart in both texts; the first of them finds all of it.
        if at >= ends.get(at - first_at, 0):
            start, end = extend(later, at, first, first_at)
            ends[at - first_at] = end
            runs.append({"start": start, "end": end})
    return runs


def with_first_place(grams: DataFrame) -> DataFrame:
    """``place`` of each gram that occurs again, and ``first``, where it occurs first."""
    firsts = grams.groupBy("gram").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return grams.join(firsts, "gram").select("place", "first")


def find_repeats(
    documents: DataFrame,
    shortest: int = SHORTEST,
    certain: int = CERTAIN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``row_key`` and ``runs``, the line ranges to remove, of each document with a later repeat."""
    lines = F.split(whole_text(text_column), "\n", -1)
    sketches = cut_lineage(
        documents.select(
            F.struct(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row_key")).alias("doc"),
            F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
            F.transform(lines, lambda line: F.size(F.split(F.trim(line), r"\s+")) - (F.trim(line) == "").cast("int")).alias("words"),
        ).dropDuplicates(["doc"])
    )

    def winnow(texts: pd.DataFrame) -> pd.Series:
        chosen = []
        for hashes, words in zip(texts["lines"], texts["words"]):
            grams = choose_fingerprints(hashes.view(np.uint64), words, shortest, certain)
            chosen.append([{"at": at, "gram": gram - 2**63} for at, gram in grams.items()])
        return pd.Series(chosen)

    choose = F.pandas_udf(winnow, "array<struct<at: int, gram: bigint>>")
    grams = sketches.select("doc", F.inline(choose(F.struct("lines", "words"))))
    grams = cut_lineage(grams.select("gram", F.struct("doc", "at").alias("place")))
    repeated = with_first_place(grams)

    @F.pandas_udf("array<struct<at: int, gram: bigint>>")
    def surround(texts: pd.DataFrame) -> pd.Series:
        found = []
        for lines, words, places in texts.itertuples(index=False):
            starts, hashes = stretches_around(lines.view(np.uint64), words, places, shortest, certain)
            found.append([{"at": at, "gram": gram} for at, gram in zip(starts.tolist(), hashes.view(np.int64).tolist())])
        return pd.Series(found)

    around = repeated.groupBy("place.doc").agg(F.sort_array(F.collect_list("place.at")).alias("places")).join(sketches, "doc")
    stretches = around.select("doc", F.inline(surround(F.struct("lines", "words", "places"))))
    stretches = cut_lineage(stretches.select("gram", F.struct("doc", "at").alias("place")))
    later = repeated.unionByName(with_first_place(stretches)).where("place > first").select("place.doc", "place.at", "first")

    # One row per pair of documents, so that their lines meet once however many fingerprints they share.
    pairs = later.groupBy("doc", F.col("first.doc").alias("first")).agg(
        F.sort_array(F.collect_list(F.struct("at", F.col("first.at").alias("first_at")))).alias("places")
    )
    sources = sketches.select(F.col("doc").alias("first"), F.col("lines").alias("first_lines"))
    matched = pairs.join(sketches.select("doc", "lines"), "doc").join(sources, "first")

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def runs(matches: pd.DataFrame) -> pd.Series:
        return pd.Series([extend_all(*row) for row in matches.itertuples(index=False)])

    return (
        matched.select("doc.row_key", F.explode(runs(F.struct("places", "lines", "first_lines"))).alias("run"))
        .groupBy("row_key")
        .agg(F.collect_set("run").alias("runs"))
    )


def remove_repeats(
    documents: DataFrame,
    shortest: int = SHORTEST,
    certain: int = CERTAIN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``row``, the input row, its ``text`` without later repeats, and ``removed``, how many lines went.

    The first occurrence by id stays, and by place within one document. Every
    repeat of at least ``certain`` words in whole lines is removed; repeats between
    ``shortest`` and that are removed where their fingerprint is chosen. Shorter
    repeated lines stay.

    - NULL texts stay NULL. NULL ids count as the first ones.
    - Rows that repeat id and text are one document and keep the same lines.
    - The input row is a struct, so no column name can clash.
    """
    repeats = find_repeats(documents, shortest, certain, id_column, text_column)
    rows = documents.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text"), row_key(id_column, text_column).alias("row_key")
    ).join(repeats, "row_key", "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.exists("runs", lambda run: (run["start"] <= i) & (i < run["end"])))
    return (
        rows.withColumn("kept", F.when(F.col("runs").isNotNull(), kept))
        .select(
            "row",
            F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
            F.when(F.col("runs").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).cast("long").alias("removed"),
        )
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of all documents without passages that an earlier one has."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select("row.doc_id", "text", "removed")
