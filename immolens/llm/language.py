"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to two bytes. The model of a
language predicts each byte of a text from the longest context it has seen and
pays an escape to the next shorter one for a byte that is new there. The text's
language is the one whose frozen statistics give the shortest code. Counting is
one grouped sum over all labelled texts; scoring is one look-up per byte in a
table of exact code lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.documents import read_table, whole_text

UNDETERMINED = "und"

# Letters without case stay themselves and so do all bytes of other scripts; anything else parts words.
FOLDED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SYMBOLS = 256


def contexts(text: str, classes: np.ndarray, symbols: int) -> np.ndarray:
    """For each byte, the number of the triple it forms with the two before it; a text starts as a word does."""
    x = classes[np.frombuffer(b"  " + text.encode().translate(FOLDED), np.uint8)]
    return (x[:-2] * symbols + x[1:-1]) * symbols + x[2:]


def count_triples(texts: DataFrame) -> DataFrame:
    """How often each triple of bytes occurs in each language: ``lang``, ``triple``, ``n``.

    The number of rows is bounded by the triples there are, not by the texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same = np.arange(SYMBOLS, dtype=np.int32)
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                seen = np.zeros(SYMBOLS**3, np.int64)
                for text in group["text"]:
                    found = contexts(text, same, SYMBOLS)
                    if len(found) < 50_000:
                        np.add.at(seen, found, 1)
                    else:
                        seen += np.bincount(found, minlength=len(seen))
                triples = np.flatnonzero(seen)
                yield pd.DataFrame({"lang": lang, "triple": triples, "n": seen[triples]})

    counted = texts.select("lang", "text").mapInPandas(count, "lang string, triple long, n long")
    return counted.groupBy("lang", "triple").agg(F.sum("n").alias("n"))


def escape_chance(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The chance of a byte that is new after a context met ``total`` times with ``kinds`` different bytes."""
    return np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)


class LanguageModel:
    """Code lengths in bits of every byte after every two bytes, for each language.

    Lengths are kept for triples that some labelled text has. Others are summed from
    the escape of their first two bytes and the length of their last two, so a
    further language adds its own triples and not a table of all possible ones.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        triples = counts["triple"].to_numpy()
        triples = np.stack([triples // SYMBOLS**2, triples // SYMBOLS % SYMBOLS, triples % SYMBOLS])
        # Bytes that no labelled text has share one symbol.
        used = np.unique(triples)
        self.classes = np.zeros(SYMBOLS, np.int32)
        self.classes[used] = np.arange(1, len(used) + 1)
        self.symbols = size = len(used) + 1
        first, second, third = self.classes[triples].astype(np.int64)
        known, row = np.unique((first * size + second) * size + third, return_inverse=True)
        before, last_two = known // size, known % size**2
        # Row 0 stands for triples that no language has, and in the escapes for contexts that none has.
        self.triple_rows = np.zeros(size**3, np.int32)
        self.triple_rows[known] = np.arange(1, len(known) + 1)
        self.triple_bits = np.zeros((len(known) + 1, len(self.languages)), np.float32)
        contexts_known = np.unique(before)
        self.context_rows = np.zeros(size**2, np.int32)
        self.context_rows[contexts_known] = np.arange(1, len(contexts_known) + 1)
        self.escape_bits = np.zeros((len(contexts_known) + 1, len(self.languages)), np.float32)
        self.pair_bits = np.zeros((size**2, len(self.languages)), np.float32)
        for i, lang in enumerate(self.languages):
            own = (counts["lang"] == lang).to_numpy()
            seen = np.bincount(row[own], counts["n"].to_numpy()[own], len(known))
            pairs = np.bincount(last_two, seen, size**2).reshape(size, size)
            chance = np.full(size, 1 / size)
            for order in (pairs.sum(0), pairs):
                total, kinds = order.sum(-1, keepdims=True), (order > 0).sum(-1, keepdims=True)
                # A byte new to the context costs its escape and then what the shorter context says.
                chance = np.where(order > 0, order / np.maximum(total + kinds, 1), escape_chance(total, kinds) * chance)
            shorter = chance.ravel()
            total, kinds = np.bincount(before, seen, size**2), np.bincount(before, seen > 0, size**2)
            escape = escape_chance(total, kinds)
            whole = np.maximum(total + kinds, 1)[before]
            self.triple_bits[1:, i] = -np.log2(np.where(seen > 0, seen / whole, escape[before] * shorter[last_two]))
            self.escape_bits[1:, i] = -np.log2(escape[contexts_known])
            self.pair_bits[:, i] = -np.log2(shorter)

    def code_lengths(self, text: str) -> np.ndarray:
        """How many bits the text takes in each language."""
        found = contexts(text, self.classes, self.symbols)
        length = np.zeros(len(self.languages))
        for start in range(0, len(found), 100_000):
            part = found[start : start + 100_000]
            rows = self.triple_rows[part]
            length += self.triple_bits[rows].sum(0, dtype=float)
            new = part[rows == 0]
            length += self.escape_bits[self.context_rows[new // self.symbols]].sum(0, dtype=float)
            length += self.pair_bits[new % self.symbols**2].sum(0, dtype=float)
        return length

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its share among all of them, each weighed by its code length."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        length = self.code_lengths(text)
        best = int(np.argmin(length))
        return self.languages[best], float(1 / np.exp2(np.minimum(length[best] - length, 0)).sum())


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learns from every text that has a language; NULL texts teach nothing."""
    texts = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    return LanguageModel(count_triples(texts).toPandas())


def identify_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents with ``language``: a struct of ``lang`` and ``score`` (0 to 1).

    A text without a letter, an empty or a NULL one is ``und`` with score 0, as is
    every text when no language was learned. Of equal code lengths the first
    language by name wins. A column named ``language`` is replaced.
    """

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang", "score"])

    return documents.withColumn("language", predict(whole_text(text_column)))


def held_out(id_column: str = "doc_id"):
    """Whether a row is kept from learning: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from the labelled ones that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_languages(documents.where(~held_out()))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
