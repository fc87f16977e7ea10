"""A training corpus in five stages, from raw documents to token ids.

Each stage takes all rows that the one before it kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.decontamination import find_leaks
from immolens.llm.documents import read_table, row_key
from immolens.llm.language import UNDETERMINED, fit_languages, identify_language
from immolens.llm.line_dedup import remove_repeats
from immolens.llm.simhash import group_near_copies
from immolens.llm.tokens import encode_documents, read_model
from immolens.session import new_output_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any text in a language; those without a label get the language they are in.

    If no document is labelled, no language can be learned, and every text with a letter stays.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    known = identify_language(rows, model).where(F.col("language.lang") != UNDETERMINED)
    return known.select(F.col("row").withField("lang", F.coalesce("row.lang", "language.lang")).alias("row")).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document has, and documents of which nothing is left."""
    rows = remove_repeats(docs).where("removed = 0 OR trim(text) <> ''")
    return rows.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*").withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document, by id, of each group of near copies."""
    keyed = docs.select(F.struct("*").alias("row"), F.struct("doc_id", row_key().alias("key")).alias("id"), "text")
    groups = group_near_copies(keyed, shingle=3, most_bits=2, id_column="id")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("id")).distinct()
    return keyed.drop("text").join(first, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    return rows.join(leaks, "row_key", "left_anti").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document and where their spans start in its text."""
    return encode_documents(docs, read_model()).drop("decoded")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
