"""Article extraction and the quality scorer on made-up pages and texts."""

from __future__ import annotations

from immolens.llm.articles import extract_articles, fit_articles
from immolens.llm.quality import LABELLERS, describe, fit_quality, score_quality

WORDS = "some plain words stand here and say what an honest sentence would say about weather or trees".split()


def sentence(i: int, n: int = 14) -> str:
    return " ".join(WORDS[(i * 5 + k * (1 + i % 3)) % len(WORDS)] for k in range(n)).capitalize() + "."


def test_articles_come_without_what_surrounds_them(spark):
    rows = []
    for i in range(60):
        body = "".join(f"<p>{sentence(i + k, 20)} &amp; more</p>" for k in range(4))
        rows.append((i, f"<nav><a href=x>Home</a></nav><article><h1>Title  {i}</h1>{body}</article><footer>All rights</footer>"))
    rows += [(60, None), (61, ""), (61, "<script>var a = '<p>no</p>'</script>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    texts = [(r.page_id, r.text) for r in extract_articles(pages, fit_articles(pages)).collect()]
    for i, text in texts[:60]:
        assert text == "\n".join([f"Title {i}", *(f"{sentence(i + k, 20)} & more" for k in range(4))])
    assert [text for _, text in texts[60:]] == ["", "", ""]


def test_copies_of_one_page_take_one_place_in_the_sample(spark):
    paragraphs = ["".join(f"<p>{sentence(i + k, 20)}</p>" for k in range(4)) for i in range(40)]
    copies = [f"<p>{sentence(3, 40)}</p>"] * 500
    different = spark.createDataFrame([(html,) for html in [*paragraphs, copies[0]]], "html string")
    repeated = spark.createDataFrame([(html,) for html in [*paragraphs, *copies]], "html string")
    assert extract_articles(repeated.selectExpr("1 AS page_id", "html"), fit_articles(repeated, sampled_pages=41)).exceptAll(
        extract_articles(repeated.selectExpr("1 AS page_id", "html"), fit_articles(different, sampled_pages=41))
    ).isEmpty()


def test_articles_are_found_in_loosely_written_pages(spark):
    body = [sentence(i, 20) for i in range(4)]
    article = f"<article>{''.join(f'<p>{text}</p>' for text in body)}</article>"
    head = "<head><title>Name</title><script>var a = '<body>'</script><meta charset=utf-8>"
    pages = [
        f"<html>{head}<body>{article}</body></html>",
        f"{head}{article}",
        f"<html>{head}</head><body>{article}</body></html>",
        f"<body><svg class=icon />{article}<svg><path d=''/></svg></body>",
        " ".join(body),
        f"<nav><a href=x>Home</a></nav>{' '.join(body[:2])} <b>{body[2]}</b> {body[3]}<footer>All rights</footer>",
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    paragraphs = [[" ".join(sentence(i + j + k, 20) for j in range(1 + (i + k) % 5)) for k in range(6)] for i in range(100)]
    tidy = [("".join(f"<p>{text}</p>" for text in texts),) for texts in paragraphs]
    trees = fit_articles(spark.createDataFrame(tidy, "html string"))
    texts = {r.page_id: r.text for r in extract_articles(rows, trees).collect()}
    assert texts == {i: ("\n" if i < 4 else " ").join(body) for i in range(len(pages))}


def test_repeated_words_speak_against_a_text_of_any_length():
    vote = list(LABELLERS).index("repeated_words")
    for n in (30, 500, 1999, 2001, 50_000):
        varied = " ".join(f"word{i % 200}" for i in range(n))
        assert describe("cheap pills " * n)[0][vote] == -1 and describe(varied)[0][vote] == 0


def test_texts_are_judged_alike_in_short_and_in_scripts_without_spaces():
    chinese = "北京是中华人民共和国的首都，也是全国的政治和文化中心，这座城市有三千多年的历史。\n每年春天，很多人来这里参观。"
    assert -1 not in describe(chinese)[0] and -1 not in describe("“Short,” they said.")[0]
    votes = dict(zip(LABELLERS, describe("BUY BUY BUY NOW BUY BUY")[0]))
    assert votes["capitals"] == votes["repeated_words"] == -1
    assert describe("x" * 26 + " and so on.")[0][-1] == 0 and describe("x" * 26)[0][-1] == -1


def test_a_text_that_makes_up_a_third_of_all_documents_is_judged_like_others(spark):
    texts = [sentence(i, 14 + i % 9) for i in range(60)]
    noise = "%%% $$$ ### " * 10
    rows = spark.createDataFrame([*enumerate(texts), *((100 + i, noise) for i in range(30))], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in score_quality(rows, fit_quality(rows)).collect()}
    assert sum(kept[i] for i in range(60)) >= 54 and not kept[100]


def test_noise_scores_below_prose(spark):
    prose = [(i, "\n".join(sentence(i + k) for k in range(5))) for i in range(200)]
    noise = [(1000 + i, " ".join(f"{w}%%% $$$" for w in sentence(i, 40).split())) for i in range(30)]
    texts = spark.createDataFrame([*prose, *noise, (5000, None), (5001, " ")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in score_quality(texts, fit_quality(texts)).collect()}
    assert sum(kept[i] for i, _ in prose) >= 190 and not any(kept[i] for i, _ in noise)
    assert not kept[5000] and not kept[5001]
