"""Text quality without hand-made labels.

Several rough labellers vote on each document: good, bad or no opinion. How far
each can be trusted is estimated from their agreement over the whole corpus by
expectation-maximisation, on the counts of their joint votes, of which there are
few. The resulting probabilities train a linear scorer over hashed tokens, which
then judges every document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from immolens.llm.documents import cut_lineage, read_table, whole_text

HASHED_TOKENS = 1 << 16
# Documents that the scorer is fitted on; votes are counted over all.
TRAINING_DOCUMENTS = 20_000
# What share of documents is taken to be good before any opinion is heard.
USUALLY_GOOD = 0.85
# Longer texts repeat more words by nature, so repetition is measured in equal blocks of at most this many words.
BLOCK_WORDS = 300

# Measure of a text, up to which value it speaks for a good one, if it ever does, and from which for a bad one.
LABELLERS = {
    "symbols": (-1, 0.03),
    "capitals": (-1, 0.4),
    "repeated_words": (-1, 0.55),
    "repeated_lines": (-1, 0.3),
    "bare_symbols": (-1, 0.1),
    "open_lines": (0.2, 0.6),
    "long_words": (0.02, 0.3),
}
# Punctuation of prose in any script, and the marks among it that close a sentence or a quote.
CLOSING = ".!?:\"')。．！？：」』）》】”’»…।؟"
PUNCTUATION = CLOSING + ",;(-，、；「『（《【“‘«–—·¿¡،؛"
LETTERS, DIGITS, SYMBOLS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+"), re.compile(rf"[^\w{re.escape(PUNCTUATION)}]")
# Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which write words without spaces between them.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
ENDS = frozenset(CLOSING)


def _token(text: str) -> int:
    return zlib.crc32(text.encode()) % HASHED_TOKENS


PLAIN_SHAPE = _token("shape a")


class _Words(dict):
    """Hashed tokens of each word met, its letters, capitals and symbols, and whether it is too long for a word.

    Between spaces, scripts that do not part words have whole clauses. Their tokens are
    single letters, and nothing is said about their length.
    """

    def __missing__(self, word: str) -> tuple[tuple[int, ...], int, int, int, bool]:
        if len(self) > 200_000:
            self.clear()
        if word.isalpha() and word.islower():
            found = (_token(word), PLAIN_SHAPE), len(word), 0, 0, len(word) > 25
        else:
            unspaced = UNSPACED.search(word) is not None
            if unspaced:
                tokens = (*map(_token, set(word.lower())), PLAIN_SHAPE)
            else:
                shape = ("A" if word.isupper() else "") + DIGITS.sub("0", LETTERS.sub("a", word))
                tokens = _token(word.lower()), _token(f"shape {shape}")
            found = (
                tokens,
                len(word) - len(LETTERS.sub("", word)),
                0 if word.islower() else sum(map(str.isupper, word)),
                len(SYMBOLS.findall(word)),
                len(word) > 25 and not unspaced,
            )
        if len(word) < 100:
            self[word] = found
        return found


KNOWN = _Words()


def describe(text: str) -> tuple[list[int], np.ndarray]:
    """Each labeller's vote (1 good, -1 bad, 0 no opinion) and the text's distinct hashed tokens."""
    words, lines = text.split(), text.split("\n")
    if not words:
        return [0] * len(LABELLERS), np.empty(0, np.int32)
    tokens, letters, capitals, symbols, bare, long = set(), 0, 0, 0, 0, 0
    counts = Counter(words)
    for word, n in counts.items():
        own_tokens, own_letters, own_capitals, own_symbols, own_long = KNOWN[word]
        tokens.update(own_tokens)
        letters += n * own_letters
        capitals += n * own_capitals
        symbols += n * own_symbols
        bare += n * (own_symbols == len(word))
        long += n * own_long
    blocks = -(-len(words) // BLOCK_WORDS)
    ends = [len(words) * i // blocks for i in range(blocks + 1)]
    distinct = sum(len(set(words[start:end])) for start, end in zip(ends, ends[1:])) if blocks > 1 else len(counts)
    measures = (
        symbols / len(text),
        capitals / max(1, letters),
        1 - distinct / len(words),
        1 - len(set(lines)) / len(lines),
        bare / len(words),
        sum(line.rstrip()[-1:] not in ENDS for line in lines) / len(lines),
        long / len(words),
    )
    votes = [-1 if m >= bad else int(m <= good) for m, (good, bad) in zip(measures, LABELLERS.values())]
    tokens.update(_token(f"{name} {int(20 * m)}") for name, m in zip(LABELLERS, measures))
    return votes, np.array(sorted(tokens), np.int32)


def estimate_labels(votes: np.ndarray, documents: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each joint vote is for a good document, given how many documents voted so.

    A labeller without an opinion says nothing about a document.
    """
    counts = documents.astype(float)[:, None]
    # Opinions against a text are rarer and say more, so one is enough to begin with.
    good = np.where((votes == -1).any(1), 0.1, 0.9)[:, None]
    for _ in range(rounds):
        odds = np.full(len(votes), np.log(USUALLY_GOOD / (1 - USUALLY_GOOD)))
        for opinion in (-1, 1):
            cast = votes == opinion
            of_good = ((counts * good * cast).sum(0) + 0.5) / ((counts * good).sum() + 1)
            of_bad = ((counts * (1 - good) * cast).sum(0) + 0.5) / ((counts * (1 - good)).sum() + 1)
            # An opinion never counts as its opposite.
            weight = np.log(of_good / of_bad)
            odds = odds + cast @ (np.maximum(weight, 0) if opinion == 1 else np.minimum(weight, 0))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))[:, None]
    return good[:, 0]


class QualityScorer:
    """Weights of the hashed tokens."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights, intercept

    def score(self, text: str) -> float:
        odds = self.weights[describe(text)[1]].sum() + self.intercept
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30)))) if text.strip() else 0.0


def fit_quality(
    documents: DataFrame, text_column: str = "text", training_documents: int = TRAINING_DOCUMENTS
) -> QualityScorer:
    """Fits the scorer on at most about ``training_documents`` different texts, chosen by their hash.

    A text counts as often as it occurs, but all its copies are one training row.
    """
    texts = documents.select(whole_text(text_column).alias("text")).where("trim(text) <> ''")
    vote = F.pandas_udf(lambda texts: texts.map(lambda text: describe(text)[0]), "array<int>")
    joint = texts.groupBy(vote("text").alias("votes")).agg(F.count("*").alias("n")).toPandas()
    if joint.empty:
        return QualityScorer(np.zeros(HASHED_TOKENS), 0.0)
    good = estimate_labels(np.stack(joint["votes"]), joint["n"].to_numpy())
    labels = {tuple(votes): float(chance) for votes, chance in zip(joint["votes"], good)}

    @F.udf(StructType([StructField("features", VectorUDT()), StructField("good", DoubleType())]))
    def example(text: str) -> tuple[SparseVector, float]:
        votes, tokens = describe(text)
        return Vectors.sparse(HASHED_TOKENS, tokens, np.ones(len(tokens))), labels[tuple(votes)]

    share = min(1.0, training_documents / int(joint["n"].sum()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    different = chosen.groupBy("text").agg(F.count("*").alias("n"))
    rows = cut_lineage(different.select(example("text").alias("example"), "n").select("example.*", "n"))
    # A doubtful document counts in part for either side.
    sides = rows.selectExpr("features", "1.0 AS label", "n * good AS weight").unionByName(
        rows.selectExpr("features", "0.0 AS label", "n * (1 - good) AS weight")
    )
    model = LogisticRegression(weightCol="weight", regParam=0.002, maxIter=30).fit(sides.where("weight > 0.001"))
    return QualityScorer(model.coefficients.toArray(), model.intercept)


def score_quality(
    documents: DataFrame, scorer: QualityScorer, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``kept``, whether it is at least a half.

    NULL and blank texts have quality 0. Ids may be NULL or repeat; other columns
    are not read. A scorer fitted on nothing gives every other text a half.
    """
    score = F.pandas_udf(lambda texts: texts.map(scorer.score).astype(float), "double")
    rows = documents.select(F.col(id_column).alias("doc_id"), score(whole_text(text_column)).alias("quality"))
    return rows.withColumn("kept", F.col("quality") >= 0.5)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all documents, by a scorer fitted on them."""
    documents = read_table(spark, tables_dir, "documents")
    return score_quality(documents, fit_quality(documents))
