"""Ranked lexical search: the best documents for each of a set of items.

A document matters to the items only through its counts of their terms and a
measure of its length. Documents that agree in both form a class: they are
hashed together, told apart by the counts themselves, and scored once. The
classes found best are then replaced by their documents in the order of their ids.

The items are the query set and small; they go to every task, in blocks of
bounded size. Documents are never joined with items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.documents import cut_lineage, read_table, whole_text

# Item texts searched for in one pass over the documents.
ITEM_BYTES_AT_ONCE = 1 << 20
# Scores of single terms in memory at once.
SCORES_AT_ONCE = 4 << 20


def find_terms(text: str) -> list[bytes]:
    """The runs of ASCII letters and digits and all characters beyond ASCII; only A-Z are lower-cased."""
    table = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
    return text.encode().translate(table).split()


def _score_classes(
    classes: pd.DataFrame, flat: np.ndarray, starts: np.ndarray, weights: np.ndarray, terms: int, top: int
) -> Iterator[tuple[int, int, int]]:
    """Item, row and score of the ``top`` best classes of each item, the first of equals.

    ``flat`` has the terms of all items in turn, ``starts`` where each item begins.
    """
    rows_at_once = max(1, SCORES_AT_ONCE // (len(flat) + terms))
    scores = []
    for at in range(0, len(classes), rows_at_once):
        block = classes.iloc[at : at + rows_at_once]
        sizes = block["terms"].map(len).to_numpy()
        row = np.repeat(np.arange(len(block)), sizes)
        counts = np.concatenate(block["counts"].to_list()).astype(np.int64)
        shares = np.zeros((len(block), terms), np.int64)
        length = 8 * np.repeat(block["length"].to_numpy(np.int64), sizes)
        shares[row, np.concatenate(block["terms"].to_list())] = 1_000_000_000 * counts // (1000 * counts + length)
        shares *= weights
        scores.append(np.add.reduceat(shares[:, flat], starts, axis=1))
    scores = np.concatenate(scores)
    order = np.argsort(-scores, axis=0, kind="stable")[:top]
    for item in range(len(starts)):
        for row in order[:, item]:
            if scores[row, item] > 0:
                yield item, row, scores[row, item]


def _search_block(texts: DataFrame, items: pd.DataFrame, top: int, schema: str) -> DataFrame:
    item_terms = [find_terms(text) for text in items["text"]]
    known = {term: i for i, term in enumerate(sorted({term for terms in item_terms for term in terms}))}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.pop("text"):
                found = find_terms(text)
                ids = [known[term] for term in found if term in known]
                distinct, times = np.unique(np.array(ids, np.int32), return_counts=True)
                lengths.append(len(found))
                terms.append(distinct)
                counts.append(times.astype(np.int32))
            yield batch.assign(n=lengths, terms=terms, counts=counts)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = cut_lineage(texts.mapInPandas(count, f"doc_id {id_type}, n long, terms array<int>, counts array<int>"))
    documents, words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.full(len(known), 0, np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    # A class is found by its hash and made sure by the counts; as many members as can be asked for go with it.
    length = F.expr(f"25 + CAST(75 * CAST(n AS decimal(38,0)) * {documents} AS decimal(38,0)) div {words or 1}")
    same = ["hash", "length", "terms", "counts"]
    members = (
        counted.where(F.size("terms") > 0)
        .select("doc_id", "terms", "counts", length.cast("long").alias("length"))
        .withColumn("hash", F.xxhash64("length", "terms", "counts"))
        .withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last())))
        .where(F.col("place") <= top)
    )
    classes = members.groupBy(*same).agg(F.sort_array(F.collect_list(F.struct("place", "doc_id"))).alias("members"))

    numbered = [(i, terms) for i, terms in enumerate(item_terms) if terms]
    flat = np.array([known[term] for _, terms in numbered for term in terms], int)
    starts = np.cumsum([0, *(len(terms) for _, terms in numbered)])[:-1]
    names = items["item_id"].iloc[[i for i, _ in numbered]].to_list()
    numbers = [items["item"].iloc[i] for i, _ in numbered]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and names:
                batch = batch.sort_values("first_id", kind="stable", ignore_index=True)
                best = pd.DataFrame(
                    _score_classes(batch, flat, starts, weights, len(known), top), columns=["at", "row", "score"], dtype=int
                )
                found = batch["members"].iloc[best["row"]].reset_index(drop=True)
                yield pd.DataFrame(
                    {
                        "item": [numbers[i] for i in best["at"]],
                        "item_id": [names[i] for i in best["at"]],
                        "score": best["score"],
                        "members": found,
                    }
                )

    ids = F.transform("members", lambda member: member["doc_id"])
    classes = classes.select("length", "terms", "counts", ids.alias("members"), F.get(ids, 0).alias("first_id"))
    return classes.mapInPandas(score, schema)


def search(
    documents: DataFrame,
    items: DataFrame,
    top: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_bytes_at_once: int = ITEM_BYTES_AT_ONCE,
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents of each item.

    A term counts the more the rarer it is among the documents, and less with each
    repeat and in longer documents. Ranks start at 1; of equal scores the smaller
    id comes first, a NULL id last. Documents without any term of an item don't appear.

    - A NULL text has no terms. Items without terms find nothing.
    - Each row of ``items`` (``item_id`` and ``text``) is an item of its own, even if its id repeats.
    - Rows that repeat an id are documents of their own; other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    items = items.select("item_id", whole_text().alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) // item_bytes_at_once)
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    schema = (
        f"item string, item_id {items.schema['item_id'].dataType.simpleString()}, score long, "
        f"members array<{texts.schema['doc_id'].dataType.simpleString()}>"
    )
    found = []
    for block in range(blocks):
        rows = items.where(F.col("block") == block).toPandas()
        rows["item"] = [f"{block}:{i}" for i in range(len(rows))]
        found.append(_search_block(texts, rows, top, schema))
    best = reduce(DataFrame.unionByName, found)

    # The best classes first, so that few are replaced by their documents.
    place = Window.partitionBy("item").orderBy(F.desc("score"), F.get("members", 0).asc_nulls_last())
    best = best.withColumn("place", F.row_number().over(place)).where(F.col("place") <= top)
    rank = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (
        best.select("item", "item_id", "score", F.explode("members").alias("doc_id"))
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
