"""Credentials in document texts, told apart by how many owners share them.

Candidates are found by pattern. Counting each candidate's hash over the whole
corpus then separates widely copied examples (a key from a tutorial stands in
the texts of many owners) from live-looking credentials of a single owner.
Everything is a DataFrame function: places come from splitting a text at its
matches and adding up lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.documents import cut_lineage, read_table, row_key, whole_text

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# A run that is too short has no longer run inside it, so the length can stand in the pattern.
# Not so for assignments: a short one still uses up its text, and is left out afterwards.
PATTERNS = {
    "assign": ASSIGNED,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    # A long word of mixed letters and digits, whatever stands around it.
    "mixed": "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}+",
}
BASE_KINDS = ("assign", "access", "hex")
SHORTEST_VALUE = 6


def _hits(text: str, kind: int, pattern: str) -> Column:
    """Each match with its place among those of its kind and the characters since the one before it."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    hits = F.transform(
        parts,
        lambda part, place: F.struct(
            F.lit(kind).alias("kind"), place.alias("place"), F.char_length(part["between"]).alias("gap"), part["match"].alias("match")
        ),
    )
    return F.filter(hits, lambda hit: hit["match"].isNotNull())


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in PATTERNS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _count_kind(kind: int) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def find_spans(texts: DataFrame, owner: list[str]) -> DataFrame:
    """The ``owner`` columns, ``start``, ``kind``, ``end`` and secret ``value`` of each span in ``text``.

    Places are code points, the end exclusive. They are running sums over the
    matches of a text, so a list of thousands of hashes costs no more than its length.
    """
    hits = texts.select(*owner, F.explode(F.concat(*[_hits("text", i, p) for i, p in enumerate(PATTERNS.values())])).alias("hit"))
    hits = hits.select(*owner, "hit.*").repartition(*owner).distinct()
    end = F.sum(F.col("gap") + F.char_length("match")).over(Window.partitionBy(*owner, "kind").orderBy("place"))
    value = F.when(F.col("kind") == BASE_KINDS.index("assign"), F.regexp_extract("match", ASSIGNED, 2)).otherwise(F.col("match"))
    spans = hits.withColumn("end", end.cast("int")).select(
        *owner, (F.col("end") - F.char_length("match")).alias("start"), "kind", "end", value.alias("value")
    )
    # A mixed word counts only if it touches no other span.
    spans = spans.where(F.length("value") >= SHORTEST_VALUE)
    base = F.col("kind") < len(BASE_KINDS)
    # Both frames grow row by row; one from a row to the end would be summed up anew for each row.
    in_order, backwards = (Window.partitionBy(*owner).orderBy(order) for order in ("start", F.desc("start")))
    return (
        spans.withColumn("before", F.max(F.when(base, F.col("end"))).over(in_order))
        .withColumn("after", F.min(F.when(base, F.col("start"))).over(backwards))
        .where(base | ~F.coalesce((F.col("before") > F.col("start")) | (F.col("after") < F.col("end")), F.lit(False)))
        .drop("before", "after")
    )


def scan_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "doc_id",
    owner_column: str = "source",
    most_owners: int = 1,
) -> DataFrame:
    """Every document with its secret spans and how many are owner-specific.

    ``spans`` holds assignments, access keys and hex runs always, and a long word
    of mixed letters and digits when at most ``most_owners`` owners have it.
    ``n_live`` counts the spans whose value is that specific, ``n_copied`` those
    found with more owners, which are examples rather than live credentials.
    ``secrets`` lists each span with its value and its owner and repository counts.

    - A NULL text counts as the empty text: no spans, and empty lists.
    - A NULL owner or repository is not counted; a value without any is live.
    - Rows that repeat id and text each get the same answer.
    - Only the named columns are read, so others may have any name.
    """
    key = row_key(id_column, text_column).alias("row_key")
    texts = documents.select(
        key, F.col(repository_column).alias("repository"), F.col(owner_column).alias("owner"), whole_text(text_column).alias("text")
    )
    candidates = cut_lineage(
        find_spans(texts, ["row_key", "repository", "owner"]).withColumn("secret", F.sha2("value", 256))
    )
    # Distinct pairs are counted before the shuffle, so a key copied everywhere stays small.
    spread = candidates.groupBy("secret").agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")
    )
    judged = F.struct("start", "kind", "end", "value", "owners", "repositories")
    judged = (
        candidates.join(spread, "secret")
        .where((F.col("kind") < len(BASE_KINDS)) | (F.col("owners") <= most_owners))
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set(judged)).alias("secrets"))
    )
    result = documents.select(F.col(id_column).alias("doc_id"), key).join(judged, "row_key", "left")
    result = result.withColumn("secrets", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)))
    live = F.filter("secrets", lambda s: s["owners"] <= most_owners)
    return result.select(
        "doc_id",
        *[_count_kind(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        _listed(F.filter("secrets", lambda s: s["kind"] < len(BASE_KINDS))).alias("base_spans"),
        _listed(F.col("secrets")).alias("spans"),
        F.size(live).cast("long").alias("n_live"),
        (F.size("secrets") - F.size(live)).cast("long").alias("n_copied"),
        "secrets",
    )


def secrets_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of all documents; each document is a repository, its source the owner."""
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
        "n_live",
        "n_copied",
    )
