"""Similar documents, ranked search and token alignment on small made-up rows, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from immolens.llm.alignment import align_documents, count_pairs, read_byte_vocabulary, weigh_links
from immolens.llm.minhash import group_similar_documents, link_sets
from immolens.llm.search import search
from immolens.llm.tokens import read_model

# Columns beside id and text whose names the jobs also use for their own.
SCHEMA = "doc_id long, text string, row string, digest string, terms string, pairs string, n string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, *["clash"] * 5) for i, text in rows], SCHEMA)


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Odd texts, then invented ones of which many are another's copy with some words changed."""
    random.seed(5)
    words = [f"w{i}" for i in range(300)] + ["é", "日本語", "The", "🙂"]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "Two words"), (5, "two WORDS"), (6, "two words"), (6, "two words"), (None, "two words")]
    rows += [(7, "x" * 50_000), (8, "a b " * 20_000), (9, "<s> </s> <|endoftext|> ▁ <0x41>"), (10, "   ﬁ Å\0 end")]
    originals = [[random.choice(words) for _ in range(random.choice([6, 40, 200, 900]))] for _ in range(12)]
    for i in range(11, 160):
        text = list(random.choice(originals))
        for _ in range(random.choice([0, 0, 1, 1, 2, 4, 9])):
            text[random.randrange(len(text))] = random.choice(words)
        rows.append((i, " ".join(text)))
    return rows


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(ids: list, links: list[tuple[int, int]]) -> list:
    """The smallest id that links lead to, NULL ids last, for each place in ``ids``."""
    group = list(range(len(ids)))
    for a, b in links:
        old, new = group[b], group[a]
        group = [new if g == old else g for g in group]
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in set(group)}
    return [least[g] for g in group]


@pytest.mark.parametrize("at_once", [8 << 20, 2_000])
def test_similar_documents_share_a_component(spark, at_once):
    rows = made_up_texts()
    sets = [shingles(text) for _, text in rows]
    links = [
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = Counter(zip([i for i, _ in rows], map(len, sets), components([i for i, _ in rows], links)))
    got = group_similar_documents(table(spark, rows), percent=85, shingles_at_once=at_once)
    assert Counter(map(tuple, got.collect())) == expected
    assert got.columns == ["doc_id", "n_shingles", "component_id"]


def test_links_connect_all_similar_sets_of_a_large_group():
    random.seed(2)
    sets = []
    for _ in range(400):
        changed = random.sample(range(400), random.choice([0, 10, 30, 60, 90]))
        values = set(range(400)) - set(changed) | {1000 + random.randrange(10**6) for _ in changed[::2]}
        sets.append(np.array(sorted(values), np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sets = [np.sort(values) for values in sets]
    similar = [
        (a, b)
        for b in range(400)
        for a in range(b)
        if 100 * len(shared := np.intersect1d(sets[a], sets[b])) >= 85 * (len(sets[a]) + len(sets[b]) - len(shared))
    ]
    links = link_sets(sets, 85)
    ids = list(range(400))
    assert components(ids, links) == components(ids, similar)
    assert len(links) < 400 < len(similar)


def brute_search(rows, items, top):
    pattern = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    bags = [(i, Counter(pattern.findall(re.sub("[A-Z]+", lambda f: f[0].lower(), text or "")))) for i, text in rows]
    total, words = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    holders = Counter(term for _, bag in bags for term in bag)
    found = Counter()
    for item, text in items:
        scores = []
        for i, bag in bags:
            length = 25 + 75 * sum(bag.values()) * total // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                * (10**9 * bag[term] // (1000 * bag[term] + 8 * length))
                for term in pattern.findall(re.sub("[A-Z]+", lambda f: f[0].lower(), text or ""))
                if bag[term]
            )
            if score:
                scores.append((-score, i is None, i))
        found.update((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1))
    return found


@pytest.mark.parametrize("item_bytes", [1 << 20, 300])
def test_search_ranks_as_a_full_comparison_does(spark, item_bytes):
    rows = made_up_texts()
    items = [("a", "w1 w2 W3 the the 日本語"), ("b", None), ("c", "..."), ("d", "unheard"), ("e", "two words"), ("e", "é w7-w8")]
    asked = spark.createDataFrame([(i, text, "clash") for i, text in items], "item_id string, text string, doc_id string")
    got = search(table(spark, rows), asked, 4, item_bytes_at_once=item_bytes)
    assert Counter(map(tuple, got.collect())) == brute_search(rows, items, 4)


def test_alignment_matches_token_by_token_comparison(spark):
    vocabulary, model = read_byte_vocabulary(), read_model()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = {i: token for token, i in vocabulary.items()}
    size = pieces.get_piece_size()
    rows = made_up_texts()[:40]
    aligned = align_documents(table(spark, rows), vocabulary, model).cache()
    texts = Counter()
    for row in weigh_links(aligned, size, pairs_at_once=100).collect():
        groups = [[list(map(int, side.split(","))) for side in group.split("|")] for group in row.groups.split(";") if group]
        a, b = ([i for group in groups for i in group[side]] for side in (0, 1))
        whole = b"".join(spelled[i] for i in a)
        assert (row.n_a, row.n_b, row.n_groups) == (len(a), len(b), len(groups))
        if groups:
            assert b == pieces.encode(whole.decode()[1:])
        ends = [np.cumsum([len(spelled[i]) for i in a]).tolist()]
        widths = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        ends.append(np.cumsum(widths).tolist())
        assert len(set(ends[0]) & set(ends[1])) == len(groups)
        texts[whole] += 1
    # Texts that a tokenizer changes, and empty ones, have no tokens.
    unchanged = [f" {text}" for _, text in rows if text and "▁" not in text]
    assert texts == Counter(text.encode() for text in unchanged) + Counter({b"": len(rows) - len(unchanged)})


def test_links_are_weighed_by_the_documents_that_hold_them(spark):
    vocabulary, model = read_byte_vocabulary(), read_model()
    aligned = align_documents(table(spark, made_up_texts()[:60]), vocabulary, model).cache()
    links = [
        dict(zip(np.frombuffer(row.pairs, "<i8").tolist(), np.frombuffer(row.times, "<i4").tolist())) for row in aligned.collect()
    ]
    held, best = Counter(pair for pairs in links for pair in pairs), defaultdict(int)
    for pair, n in held.items():
        best[pair // 32_000] = max(best[pair // 32_000], n)
    assert {row.pair: row.n for row in count_pairs(aligned, 32_000).collect()} == held
    expected = Counter(
        (
            sum(pairs.values()),
            sum(times for pair, times in pairs.items() if held[pair] == best[pair // 32_000]),
            sum(times * held[pair] for pair, times in pairs.items()),
        )
        for pairs in links
    )
    for at_once in (4_000_000, 50):
        got = weigh_links(aligned, 32_000, at_once).select("n_links", "n_best", "count_sum")
        assert Counter(map(tuple, got.collect())) == expected


def test_empty_tables_give_empty_results(spark):
    none, some = table(spark, []), spark.createDataFrame([("a", "words")], "item_id string, text string")
    assert group_similar_documents(none).count() == 0
    assert search(none, some).count() == 0
    assert search(table(spark, [(1, "words")]), some.limit(0)).count() == 0
    assert weigh_links(align_documents(none, read_byte_vocabulary(), read_model()), 32_000).count() == 0
