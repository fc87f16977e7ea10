"""The corpus pipeline on small made-up documents, with odd rows among them."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from immolens.llm.documents import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone window garden letter morning candle bridge market winter singer harbour".split()


def prose(seed: int, n: int = 60) -> str:
    chance = np.random.default_rng(seed)
    return "\n".join(" ".join(chance.choice(WORDS, 12)) for _ in range(n // 12))


QUESTION = "if a farmer sells 12 sheep at the market in Lyon and buys 3 goats how many animals does he have now"
SHARED = prose(99, 72)


def write_tables(spark, folder: str, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    texts = {i: prose(i) for i in range(20)}
    texts |= {20: None, 21: "", 22: "12 % 34", 23: texts[0], 24: f"{prose(24)}\n{SHARED}", 25: f"{SHARED}\n{prose(25)}"}
    texts |= {26: f"{prose(26)}\n{QUESTION}\n{prose(27)}"}
    rows = [(i, text, "en" if i % 2 else None, "a", len(text or "")) for i, text in texts.items()]
    rows += [rows[5], (None, prose(50), "en", None, None)]
    folder = write_tables(spark, str(tmp_path), rows)

    docs, left = read_table(spark, folder, "documents"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        left.append(sorted(r.doc_id for r in docs.where("doc_id IS NOT NULL").collect()))
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        if i == 1:
            kept = {r.doc_id: r for r in docs.collect()}
            assert kept[24].text == texts[24] and kept[25].text == prose(25)
            assert kept[25].n_chars == len(prose(25))
    # Only texts without a letter go first; then the whole copy, then the repeated row, then the question.
    assert set(left[0]) == {*range(20), 23, 24, 25, 26}
    assert set(left[1]) == {*range(20), 24, 25, 26}
    assert left[2] == [*range(20), 24, 25, 26]
    assert left[3] == left[4] == [*range(20), 24, 25]
    assert docs.where("doc_id IS NULL").count() == 1


def test_documents_without_any_language_label_stay(spark, tmp_path):
    texts = [prose(1), "один текст", "12 % 34", "", None]
    rows = [(i, text, None, "a", len(text or "")) for i, text in enumerate(texts)]
    folder = write_tables(spark, str(tmp_path), rows)
    docs = read_table(spark, folder, "documents")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()} == {0, 1}


def test_empty_tables_pass_through(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, str(tmp_path), [])).count() == 0
