from __future__ import annotations

import random

import numpy as np
import pytest

from candela.llm import main_text
from candela.llm.boosting import BoostedTrees


def page(seed, article="article", extra=""):
    """A made-up page and its main text."""
    rng = random.Random(seed)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."
    blocks = [prose(4), *[", ".join(prose(rng.randint(5, 25)) for _ in range(2)) for _ in range(rng.randint(1, 6))]]
    links = "".join(f'<li><a href="/{i}">{prose(1)}</a></li>' for i in range(rng.randint(3, 9)))
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}" + rng.choice(["</p>", "<br>", ""]) for b in blocks[1:])
    around = [f'<div class="{rng.choice(["ad", "cookie-notice", "sidebar"])}">{prose(6)}</div>' for _ in range(2)]
    html = (f"<html><head><title>{blocks[0]}</title><style>p{{}}</style></head><body><nav><ul>{links}</ul></nav>{around[0]}"
            f"<{article}>{body}</{article.split()[0]}>{extra}{around[1]}<footer>&copy; {prose(5)}</footer></body></html>")
    return html, "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, page(i)[0], 1) for i in range(150)]
    return main_text.learn(spark.createDataFrame(rows, "page_id long, html string, text int"))


def test_unseen_pages_give_their_article(spark, model):
    comments = '<div id="comments"><p>First, I like it. Really, so much.</p></div>'
    pages = [page(1000 + i) for i in range(40)]
    pages += [page(2000 + i, 'div class="post-content"', comments) for i in range(20)]
    docs = spark.createDataFrame([(i, h, "x") for i, (h, _) in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract(docs, model).collect()}
    right = [got[i] == text for i, (_, text) in enumerate(pages)]
    assert np.mean(right[:40]) >= 0.95 and np.mean(right[40:]) >= 0.9


def test_copies_of_a_page_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(main_text, "BoostedTrees", lambda features, labels: len(labels))
    pages = [page(i)[0] for i in range(5)]
    learned = [main_text.learn(spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string"))
               for htmls in (pages, pages + pages[:1] * 200)]
    assert learned == [sum(len(main_text.Page(html).parent) for html in pages)] * 2


def test_odd_pages(spark, model):
    odd = [None, "", "   ", "<", "<p", "</div></div>", "<!-- <p>a</p>", "<script>let a = '<p>'", "<p>" * 3000, "&amp;&nbsp;", "<div>" * 3000]
    docs = spark.createDataFrame([(None, h) for h in odd], "page_id long, html string")
    rows = main_text.extract(docs, model).collect()
    assert len(rows) == len(odd) and all(r.text is not None for r in rows)


def test_pages_without_a_marked_article_lose_their_surroundings(spark, tmp_path):
    rows = [(1, "u", "<nav>Menu</nav><div>Some text.</div><footer>End</footer>"), (2, "v", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/a/pages.parquet")
    assert [tuple(r) for r in main_text.page_texts(spark, f"{tmp_path}/a").orderBy("page_id").collect()] == [
        (1, "u", "Some text.", 10), (2, "v", "", 0)]
    pages.limit(0).write.parquet(f"{tmp_path}/b/pages.parquet")
    assert main_text.page_texts(spark, f"{tmp_path}/b").count() == 0


def test_choices_never_contradict():
    read = main_text.Page("<div><p>one</p><ul><li>two<li>three</ul></div><p>four &lt;b&gt; &eacute;\n x<br>y")
    odds = np.array([0, -9.0, 5, 5, -1, 3, 3, 3, 3, 1, 1])[:len(read.parent)]
    assert read.main_text(odds).split("\n")[-1] == "four <b> é x y"
    odds[1] = -100
    assert read.main_text(odds) == "four <b> é x y"


@pytest.mark.parametrize("html", [
    "<html><head><title>no</title><meta name=a><style>no</style><body><p>one</p><p>two</p>",
    "<head><title>no</title><link rel=a><p>one</p><p>two</p>",
    "<head><noscript><img src=a></noscript><title>no</title>\n one<p>two</p>",
    '<head></head><p><svg class="icon"/>one</p><p>two</p>',
    "<p>one<svg/></p><svg><path/><text>no</text></svg><p>two</p>",
    "<div><a><svg><path></a>one</div><svg><g><p>two</p>",
    "<svg><foreignObject><p>no</p></foreignObject><text>no</text></svg><p>one</p><p>two</p>",
    "<div><button><b>no</b></div><p>one</p><p>two</p>",
])
def test_text_after_elements_without_an_end_tag(html):
    assert [text for text in main_text.Page(html).text if text] == ["one", "two"]


def test_trees_learn_an_interaction():
    rng = np.random.RandomState(0)
    x = rng.rand(2000, 3)
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    model = BoostedTrees(x[:1000], y[:1000])
    assert np.mean((model.log_odds(x[1000:]) > 0) == y[1000:]) > 0.97
