"""How the tokens of two tokenizers lie over one another in the same text.

Both tokenizers cut the same bytes. ``pandas.merge_asof`` finds for each token
start the other side's token that covers it; both directions together are all
overlaps. Where tokens of both sides end together, a group ends: the shortest
stretches that both vocabularies can spell. How many documents hold a pair of ids
linked tells which id of one vocabulary stands for an id of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.documents import cut_lineage, read_table, whole_text
from immolens.llm.tokens import read_model
from immolens.session import new_output_dir

# How a byte-level model parts a text before it merges: contractions, words, numbers, signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CHARACTERS_AT_ONCE = 500_000
# Id pairs whose counts go to every task at once, 13 bytes each.
PAIRS_AT_ONCE = 4_000_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def read_byte_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """The ids of a byte-level BPE tokenizer file by the bytes they stand for, without its special tokens.

    By default the 50k model in the folder that TOKENIZER_DIR names. Ids must follow the order of the merges.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = json.load(file)
    # Bytes that print as themselves in Latin-1 are written so, the others from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in tokenizer["added_tokens"]}
    ids = {text: i for text, i in tokenizer["model"]["vocab"].items() if text not in special}
    merges = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in tokenizer["model"]["merges"]]
    merged = [ids[text] for text in merges]
    if merged != sorted(merged):
        raise ValueError("only models whose ids follow the order of their merges are supported")
    return {bytes(byte[c] for c in text): i for text, i in ids.items()}


class TokenPair:
    """A byte-level and a SentencePiece tokenizer side by side, with the bytes of each token."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.b_widths = np.array([len(piece) for piece in self.b_bytes])
        self.a_widths = np.zeros(max(vocabulary.values()) + 1, int)
        for token, i in vocabulary.items():
            self.a_widths[i] = len(token)
        numbers = range(max(len(self.a_widths), len(self.b_widths)))
        self.written = np.array([f"{i}{mark}".encode() for mark in ",|;" for i in numbers], object)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for each text; none where the tokens don't spell the text."""
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64)
        encoded = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = f" {text}".encode()
            a = self.a.encode_ordinary(f" {text}") if text else []
            spelled = text and self.a.decode_bytes(a) == whole and b"".join([self.b_bytes[i] for i in b]) == whole
            encoded.append((np.array(a, np.int64), np.array(b, np.int64)) if spelled else empty)
        return encoded

    def align(self, texts: list[str]) -> pd.DataFrame:
        """The columns of ALIGNED for each text."""
        encoded = self.encode(texts)
        rows = np.arange(len(texts))
        sizes = [np.array([len(ids[side]) for ids in encoded], int) for side in (0, 1)]
        ids_a, ids_b = (np.concatenate([ids[side] for ids in encoded]) for side in (0, 1))
        end_a, end_b = np.cumsum(self.a_widths[ids_a]), np.cumsum(self.b_widths[ids_b])
        a = pd.DataFrame({"start": end_a - self.a_widths[ids_a], "text": np.repeat(rows, sizes[0]), "a": np.arange(len(ids_a))})
        b = pd.DataFrame({"start": end_b - self.b_widths[ids_b], "text": np.repeat(rows, sizes[1]), "b": np.arange(len(ids_b))})

        # Tokens that start together would be found in both directions.
        under = pd.merge_asof(a, b, on="start", by="text")
        over = pd.merge_asof(b, a, on="start", by="text", allow_exact_matches=False)
        over = over[~np.isin(over["start"], a["start"], kind="table" if len(a) else None)]
        pairs = ids_a[np.concatenate([under["a"], over["a"].astype(int)])] * len(self.b_widths)
        pairs += ids_b[np.concatenate([under["b"], over["b"]]).astype(int)]
        of = np.concatenate([under["text"], over["text"]]).astype(np.int64)
        every = len(self.a_widths) * len(self.b_widths)
        distinct, times = np.unique(of * every + pairs, return_counts=True)
        cuts = np.searchsorted(distinct, rows[1:] * every)

        shared_a, shared_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        group_a, group_b = np.cumsum(shared_a) - shared_a, np.cumsum(shared_b) - shared_b
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        marks = len(self.written) // 3
        written = self.written[np.concatenate([ids_a + marks * shared_a, ids_b + 2 * marks * shared_b])[order]].tolist()
        ends = np.cumsum(sizes[0] + sizes[1])
        return pd.DataFrame(
            {
                "n_a": sizes[0],
                "n_b": sizes[1],
                "n_groups": np.bincount(a["text"], shared_a, len(texts)).astype(int),
                "n_links": np.bincount(of, minlength=len(texts)),
                "groups": [b"".join(written[i:j])[:-1].decode() for i, j in zip([0, *ends], ends)],
                "pairs": [part.astype("<i8").tobytes() for part in np.split(distinct % every, cuts)],
                "times": [part.astype("<i4").tobytes() for part in np.split(times, cuts)],
            }
        )


def align_documents(
    documents: DataFrame,
    vocabulary: dict[bytes, int],
    model: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Both token sequences of every document, laid over one another.

    ``groups`` is written ``a1,a2|b1;a3|b2,b3`` with the ids of each group; ``pairs``
    has the document's distinct linked id pairs as ``a * size of b + b`` and ``times`` how
    often each is linked, packed as little-endian integers.

    - The byte-level tokenizer reads a space and the text, the other adds that space itself.
    - A NULL or empty text has no tokens, nor has one that a tokenizer changes.
    - Ids may be NULL or repeat; other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = TokenPair(vocabulary, model)
        for batch in batches:
            slices = batch["text"].str.len().cumsum() // CHARACTERS_AT_ONCE
            for _, rows in batch.groupby(slices):
                yield tokenizers.align(rows["text"].to_list()).assign(doc_id=rows["doc_id"].to_numpy())

    return texts.mapInPandas(align, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair``, ``n`` documents that hold it linked, and whether that is the ``best`` of its first id."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch["pairs"]), "<i8")
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, np.ones(len(new), int)]), len(pairs)).astype(int)
            if len(pairs) > PAIRS_AT_ONCE:
                yield pd.DataFrame({"pair": pairs, "n": n})
                pairs, n = pairs[:0], n[:0]
        yield pd.DataFrame({"pair": pairs, "n": n})

    counts = aligned.select("pairs").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    of_id = Window.partitionBy(F.expr(f"pair div {size_b}"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_id))


def weigh_links(aligned: DataFrame, size_b: int, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``aligned`` with ``n_best``, its links to the likeliest partner of their first id, and ``count_sum``, their counts.

    The pairs' counts go to the tasks in parts of about ``pairs_at_once``, so no task
    has to hold them all.
    """
    spark = aligned.sparkSession
    counts = cut_lineage(count_pairs(aligned, size_b))
    parts = max(1, -(-counts.count() // pairs_at_once))
    weighed = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow()
        order = np.argsort(table["pair"].to_numpy())
        shared = spark.sparkContext.broadcast([table[name].to_numpy()[order] for name in ("pair", "n", "best")])

        def add(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            pairs, n, best = shared.value
            for batch in batches:
                mine = np.frombuffer(b"".join(batch["pairs"]), "<i8")
                times = np.frombuffer(b"".join(batch["times"]), "<i4").astype(np.int64)
                of = np.repeat(np.arange(len(batch)), batch["pairs"].map(len) // 8)
                if len(mine) and len(pairs):
                    at = np.minimum(np.searchsorted(pairs, mine), len(pairs) - 1)
                    times = times * (pairs[at] == mine)
                    for name, values in (("n_best", times * best[at]), ("count_sum", times * n[at])):
                        sums = np.zeros(len(batch), np.int64)
                        np.add.at(sums, of, values)
                        batch[name] += sums
                yield batch

        weighed = weighed.mapInPandas(add, weighed.schema)
        if part < parts - 1:
            weighed = cut_lineage(weighed)
    return weighed


def alignment_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece model align in every document."""
    model = read_model()
    aligned = align_documents(read_table(spark, tables_dir, "documents"), read_byte_vocabulary(), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = new_output_dir(spark, "alignment")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    return weigh_links(spark.read.parquet(path), size_b).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
