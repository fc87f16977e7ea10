"""Documents as token ids of a SentencePiece model, with their source spans, and back."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.documents import read_table, whole_text
from immolens.llm.pieces import PieceModel

# Rows encoded before their tokens leave the Python worker, which bounds its memory.
ROWS_AT_ONCE = 200


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32k BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(
    documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``ids``, ``starts`` and ``decoded`` of every document.

    ``ids`` are the token ids with begin and end, ``starts`` the UTF-8 byte of the
    text at which each one's span starts; it ends where the next one starts. Both
    are packed as little-endian unsigned 32-bit integers, as training reads them.
    ``decoded`` is what the ids say, to be held against the text.

    - A NULL text counts as the empty text, which has the begin and end ids alone.
    - Ids may be NULL or repeat; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for batch in batches:
            for rows in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                encoded = [pieces.encode(text) for text in rows.column("text").to_pylist()]
                columns = {
                    "doc_id": rows.column("doc_id"),
                    "ids": pa.array([ids.tobytes() for ids, _ in encoded], pa.binary()),
                    "starts": pa.array([starts.tobytes() for _, starts in encoded], pa.binary()),
                    "decoded": pa.array([pieces.decode(ids) for ids, _ in encoded], pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, ids binary, starts binary, decoded string")


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of packed ids; NULL where there are none."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = PieceModel(model)
        for packed in batches:
            yield packed.map(lambda ids: pieces.decode(np.frombuffer(ids, "<u4")), na_action="ignore")

    return decode(ids)


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return encode_documents(read_table(spark, tables_dir, "documents"), read_model()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
