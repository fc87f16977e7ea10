"""The main text of web pages, by boosted trees over the pages' elements.

Spark ML fits the trees on practice pages composed of a bounded sample of the
real ones. Each page's elements are then scored together and read from the top
down, so that no element contradicts those above it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.documents import cut_lineage, read_table, whole_text
from immolens.llm.page_layouts import compose
from immolens.llm.page_nodes import FEATURES, Page

# Real pages whose paragraphs the practice pages use, and practice pages made of each.
SAMPLED_PAGES = 300
LAYOUTS_PER_PAGE = 3
PAGES_AT_ONCE = 100


class Trees:
    """Fitted trees as arrays, to score many elements in one go."""

    def __init__(self, description: str):
        self.trees: list[tuple[float, np.ndarray]] = []
        for tree in re.split(r"\n\s*Tree \d+ ", description)[1:]:
            lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree))
            nodes: list[list[float]] = []

            def read() -> int:
                feature, limit, value = next(lines)
                node = len(nodes)
                nodes.append([0, np.inf, node, node, float(value or 0)])
                if not value:
                    nodes[node][:2] = int(feature), float(limit)
                    nodes[node][2] = read()
                    nodes[node][3] = read()
                return node

            read()
            self.trees.append((float(re.match(r"\(weight (\S+)\)", tree)[1]), np.array(nodes)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, nodes in self.trees:
            at = np.zeros(len(features), int)
            while True:
                low = features[rows, nodes[at, 0].astype(int)] <= nodes[at, 1]
                below = np.where(low, nodes[at, 2], nodes[at, 3]).astype(int)
                if (below == at).all():
                    break
                at = below
            total += weight * nodes[at, 4]
        return total


def fit_articles(pages: DataFrame, html_column: str = "html", sampled_pages: int = SAMPLED_PAGES) -> Trees:
    """Fits the trees on practice pages composed of at most ``sampled_pages`` different real ones."""

    def practise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html, seed in zip(batch["html"], batch["seed"]):
                paragraphs = [escape(text) for _, text in Page(html).blocks if len(text) > 60]
                for i in range(LAYOUTS_PER_PAGE):
                    page = Page(compose(paragraphs, seed + i))
                    yield pd.DataFrame({"features": list(page.features()), "label": np.array(page.labels(), float)})

    html = whole_text(html_column)
    hashed = pages.select(html.alias("html"), F.xxhash64(html).alias("seed"))
    # Hashes are chosen first, so that copies of a page take one place and no other page's source is moved.
    chosen = hashed.select("seed").distinct().orderBy("seed").limit(sampled_pages)
    sample = hashed.join(F.broadcast(chosen), "seed").groupBy("seed").agg(F.min("html").alias("html"))
    elements = cut_lineage(sample.mapInPandas(practise, "features array<double>, label double"))
    if elements.isEmpty():
        return Trees("")
    trees = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=1, maxBins=64)
    return Trees(trees.fit(elements.withColumn("features", array_to_vector("features"))).toDebugString)


def extract_articles(pages: DataFrame, trees: Trees, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``page_id`` and ``text``, the page's article, one line for each of its blocks.

    Character references are decoded and white space within a block is one space.
    A NULL or empty page, or one without an article, has the empty text. Ids may be
    NULL or repeat; other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, PAGES_AT_ONCE) for i in range(0, len(batch), PAGES_AT_ONCE)):
                read = [Page(html) for html in rows.column("html").to_pylist()]
                features = [page.features() for page in read]
                margins = np.split(
                    trees.margins(np.concatenate(features)), np.cumsum([len(table) for table in features])[:-1]
                )
                texts = [page.decode(margin) for page, margin in zip(read, margins)]
                yield pa.RecordBatch.from_pydict({"page_id": rows.column("page_id"), "text": pa.array(texts, pa.string())})

    rows = pages.select(F.col(id_column).alias("page_id"), whole_text(html_column).alias("html"))
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, text string")


def articles_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = read_table(spark, tables_dir, "pages")
    page = F.struct("page_id", "url").alias("page_id")
    return extract_articles(pages.select(page, "html"), fit_articles(pages)).select(
        "page_id.page_id", "page_id.url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
