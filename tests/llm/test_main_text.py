import re
from html import unescape

import numpy as np

from dealscope.llm.main_text import TAGS, WORDS, Labeller, _vector, blocks, extract, main_text_report, stack_pages, train


def _expected(html):
    """The article of the test pages, which are all built alike: its headings and paragraphs."""
    article = re.search(r"<article>(.*?)</article>", html, re.S)[1]
    pieces = re.split(r"</?(?:p|h\d|ul|li|table|tr|td)[^>]*>", article)
    lines = [re.sub(r"[ \t\n\r\f\v]+", " ", unescape(re.sub(r"<br>", " ", x).replace("<b>", "").replace("</b>", ""))).strip() for x in pieces]
    return "\n".join(x for x in lines if x)


def test_articles_of_the_pages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = main_text_report(spark, folder).collect()
    wrong = [r.page_id for r in rows if r.text != _expected(pages[r.page_id])]
    assert len(rows) == len(pages) and len(wrong) <= len(rows) // 100, wrong
    assert all(r.n_chars == len(r.text) for r in rows)


#: A page made up for this test, in a style that the data doesn't have.
PAGE = """<html><head><title>T</title><style>x{}</style></head><body><div class="cookie-notice">We use cookies.</div>
<div id="menu"><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></div>
<div class="post content"><h1>Harbour &amp; wind</h1><p>The first ship&nbsp;came in   at dawn, and the town woke slowly.<p>Nobody had expected it to stay for more than a day.
<script>ignored("<p>no</p>")</script></p></div>
<div class="comments"><p>Great article, thanks!</p></div><footer>Copyright 2020</footer>"""


def test_other_page_styles_and_odd_pages(spark, data_root):
    model = train(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<div"), (5, "<p>" * 3000), (6, "<article>" + "<p>A plain sentence with some words in it.</p>" * 4000), (1, PAGE)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, html string, main_text string")
    got = [(r.page_id, r.main_text) for r in extract(df, model).collect()]
    want = "Harbour & wind\nThe first ship came in at dawn, and the town woke slowly.\nNobody had expected it to stay for more than a day."
    assert got[0] == got[6] == (1, want)
    assert [t for _, t in got[1:5]] == ["", "", "", ""]
    assert got[5][1].count("\n") == 3999
    assert extract(df.limit(0), train(df.limit(0))).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = Labeller()
    size = model.p["on"].shape[0] - 16
    x, lengths = stack_pages([rng.normal(size=(n, size)).astype(np.float32) for n in (3, 5)])
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    out, steps = model._read(x, "on")
    weight = rng.normal(size=out.shape)
    gradient = model._learn(x, "on", steps, weight)
    for at in [(0, 0), (5, 20), (size + 2, 40), (size - 1, 63)]:
        kept, values = model.p["on"][at], []
        for step in (1e-2, -1e-2):
            model.p["on"][at] = kept + step
            values.append((model._read(x, "on")[0] * weight).sum())
        model.p["on"][at] = kept
        assert abs((values[0] - values[1]) / 2e-2 - gradient[at]) < 1e-2 * max(1, abs(gradient[at]))


def test_all_words_of_a_block_count():
    first, last, both = (_vector(("p",), text, 0)[TAGS : TAGS + WORDS] for text in ("sea " * 300, "wind " * 300, "sea " * 300 + "wind " * 300))
    assert first.argmax() != last.argmax()
    np.testing.assert_allclose(both, (first + last) / 2)


def test_blocks_keep_text_and_marks():
    got = blocks('<nav class="Top bar"><a href="x">a</a></nav>one<!-- no --> <b>two</b><p>x &lt; y<p>z')
    assert [(t, k) for _, t, k in got] == [("a", 1), ("one two", 0), ("x < y", 0), ("z", 0)]
    assert got[0][0] == ("nav", "top", "bar")


def test_elements_without_end_tag_hide_only_themselves():
    # Broken pages made up for this test.
    def texts(html):
        return [t for _, t, _ in blocks(html)]

    assert texts("<head><title>T</title><style>p{}</style><p>Article") == ["Article"]
    assert texts("<head><title>T<body><p>Article") == ["Article"]
    for name in ("button", "select", "object", "svg", "video", "audio", "canvas", "noscript", "template"):
        assert texts(f"<{name}>x<p>One</p><p>Two</p>") == ["One", "Two"]
        assert texts(f"<article><p>One<{name}>x</article><p>Two<{name}>y</{name}> three") == ["One", "Two three"]
        assert texts(f"<p>One<{name}>x<div>y</div></{name}> two") == ["One two"]
    assert texts("<p>One<object>x<object>y</object>z</object> two<script>'<p>three'") == ["One two"]
