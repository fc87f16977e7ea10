"""Reading the document tables, and the one place where intermediate tables are cut off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def whole_text(text: str | Column = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The rows written once to the cluster's shared checkpoint folder.

    A lost executor then costs a re-read, and a table used twice is computed once.
    """
    return frame.checkpoint()


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A digest of a row's id and text, to find the row again; rows that repeat both share it."""
    return F.md5(F.concat_ws(":", F.col(id_column), F.md5(whole_text(text_column))))
