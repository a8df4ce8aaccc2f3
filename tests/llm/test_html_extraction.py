import html
import re
from itertools import product

import numpy as np
import pytest

from tallyline.llm import html_extraction as h
from tallyline.llm.page_samples import MAIN, sample_page
from tallyline.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def trees(spark):
    return h.fit_extractor(spark)


def texts_of(trees, pages):
    nodes = h.Nodes()
    for page in pages:
        nodes.read(page)
    return h.decode(nodes, trees.score(nodes.features()))


def test_sample_pages_that_were_not_learnt(trees):
    pages = [sample_page(i) for i in range(10**6, 10**6 + 400)]
    right = found = said = both = 0
    for page, text in zip(pages, texts_of(trees, [p.replace(MAIN, "") for p in pages]), strict=True):
        nodes = h.Nodes()
        nodes.read(page)
        main = " ".join(t.replace(MAIN, "") for t in nodes.texts if t and MAIN in t)
        right += text == main
        a, b = set(text.split()), set(main.split())
        found, said, both = found + len(b), said + len(a), both + len(a & b)
    assert right > 0.9 * len(pages) and both > 0.985 * found and both > 0.985 * said


def test_articles_of_whole_pages(spark, trees):
    pages = read_table(spark, data_dir("sf0.01"), "pages")
    for row in h.main_text(pages.withColumn("text", pages.html), trees, text_col="main").collect():
        article = re.search("<article>(.*)</article>", row.text, re.S)[1]
        blocks = re.sub("</?b>", "", re.sub("</?(p|h1|br)>", "\n", article))
        assert row.main == " ".join(html.unescape(blocks).split())


def test_parts_in_boxes_without_tags_of_their_own(trees):
    said = "This is a longer sentence, which tells readers something about the matter at hand. "
    page = f"""<body><div class="cookie-consent">We use cookies. {said}<button>OK</button></div><div id="header"><a href="/">Daily</a></div>
    <div class="menu"><a href="/a">One</a> <a href="/b">Two</a> <a href="/c">Three</a></div>
    <div class="post-content"><h1>A &amp; B</h1><p>{said * 3}<p>Second&nbsp;  one, in<b>line</b>.<div class="advertisement"><p>Buy now. {said}</p></div><p>{said * 2}</p></div>
    <div class="sidebar"><h3>Related</h3><p>{said}</p></div><div id="comments"><div class="comment"><b>Ann</b><p>I disagree. {said}</p></div></div>
    <div class="footer">&copy; 2020. {said}</div><script>if (a < b) "</p>"</script></body>"""
    assert texts_of(trees, [page]) == [" ".join(f"A & B {said * 3} Second one, inline. {said * 2}".split())]


def test_odd_pages(spark, trees):
    deep = "<div>" * 30_000 + "<p>x" * 5
    odd = [None, "", "  ", "<", "<!--", "<script>", "<p", "</p></div>", "&lt;b&gt; <a", deep, "<table><tr><td>a</table>" * 500, '<p class="' * 5000, "<li>a" * 3000, "w " * 300_000]
    rows = [(i if i % 3 else None, page, 7, "x") for i, page in enumerate(odd + odd[:4])]
    pages = spark.createDataFrame(rows, "page_id long, html string, text long, url string")
    got = h.main_text(pages, trees)
    assert got.columns == ["page_id", "url", "text"] and got.count() == len(rows)
    assert all(r.text is not None and r.text == " ".join(r.text.split()) for r in got.collect())
    assert h.main_text(pages.limit(0), trees).count() == 0


def test_markup_is_read_as_browsers_do():
    nodes = h.Nodes()
    nodes.read("a<p>b<b>c</b><p title='>'>d<br>e<!-- <p> -->f<ul><li>g<ul><li>h</ul>i<li>j</ul><textarea>no</textarea>k&#233;</div><td>l")
    assert [t for t in nodes.texts if t] == ["a", "bc", "d ef", "g", "h", "i", "j", "ké", "l"]
    ends = {t: nodes.texts[nodes.rows[i][0] : nodes.ends[nodes.rows[i][0]]] for i, t in enumerate(nodes.texts) if t}
    assert [t for t in ends["g"] if t] == ["g", "h", "i"] and [t for t in ends["d ef"] if t] == ["d ef"]


def test_the_best_consistent_choice_is_found():
    pick = np.random.default_rng(3)
    for _ in range(60):
        n = int(pick.integers(2, 10))
        nodes, scores = h.Nodes(), pick.normal(size=n)
        nodes.roots = [0]
        for i in range(n):
            nodes.add(int(pick.integers(0, i)) if i else -1, 1, 0, 0, f"t{i}")
        parents = [row[0] for row in nodes.rows]
        allowed = [c for c in product([0, 1], repeat=n) if all(not c[i] or p < 0 or c[p] for i, p in enumerate(parents))]
        best = max(allowed, key=lambda c: np.dot(c, scores))
        assert h.decode(nodes, scores) == [" ".join(f"t{i}" for i in range(n) if best[i])]
