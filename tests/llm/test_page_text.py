"""Main texts of pages: exact inference, unseen layouts and stored pages.  All pages below are made up for these tests."""

from __future__ import annotations

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from geoweave.llm import page_text


@pytest.fixture(scope="module")
def model():
    return page_text.train(page_text.labelled_layouts())


def blocks(html):
    return list(page_text.parse(html).text.values())


def test_blocks_follow_the_markup():
    assert blocks("<p>a<b>b</b> <a href='x>y'>c</a>\n d<br>e<p>f &amp; g&nbsp;h<div>i</div>j") == ["ab c d e", "f & g h", "i", "j"]
    assert blocks('<script>var t="</p><p>no";</script>x<!-- <p>no --><style>no</style><title>no</title> y') == ["x y"]
    assert blocks("<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e</div><td>f</table>") == ["a", "b", "c", "d", "e", "f"]
    assert blocks("1 < 2 <3 </nothing> <p") == ["1 < 2 <3"]
    assert blocks('a <p class="open>b') == ["a"]
    assert blocks("") == blocks(" <div> </div>") == []
    assert blocks("<div>" * 3000 + "deep" + "</section>" * 3000) == ["deep"]


def test_marginals_match_all_assignments():
    tree = page_text.parse("<div class=a>x<p>y</p></div><ul><li>z</ul>")
    rng = np.random.default_rng(0)
    model = page_text.Model(rng.normal(0, 1, page_text.BUCKETS), rng.normal(0, 1, (2, 2, 2)))
    weight = [model.weights[list(f)].sum() for f in tree.features]
    total, main = 0.0, np.zeros(len(weight))
    for states in product((0, 1), repeat=len(weight)):
        score = np.dot(weight, states) + sum(model.edges[int(k in tree.text), states[tree.parent[k]], states[k]] for k in range(1, len(weight)))
        total += np.exp(score)
        main += np.exp(score) * np.array(states)
    both = page_text.Forest([tree, tree])
    assert np.allclose(model.marginals(both)[0], np.tile(main / total, 2))


def test_unseen_fillings_and_a_layout_without_known_names(model):
    trees = page_text.labelled_layouts(3, seed=5)
    forest = page_text.Forest(trees)
    right = (model.marginals(forest)[0] >= 0.5) == np.concatenate([page_text.states(t) for t in trees])
    assert right[forest.is_text == 1].mean() > 0.98
    text = "This is a paragraph of the report, and it is long enough to be one of those."
    page = (f"<body><div class='top-nav'><a>Home</a> <a>News</a></div><div class='zz1'><div class='zz2'><p>{text}</p><p>{text}</p><p>Yes.</p></div></div>"
            "<div class='user-comments'><div class='comment'><p>I don't think so.</p></div></div><div class='footer'>All rights</div></body>")
    assert page_text.extract(model, [page]) == [f"{text}\n{text}\nYes."]


def test_odd_pages_have_defined_texts(spark, model):
    pages = [None, "", " ", "<p>", "<!-- <p>Nothing -->", "<nav><a>Home</a></nav>"]
    df = spark.createDataFrame([(i, p, "mine") for i, p in enumerate(pages)], "page_id bigint, html string, text string")
    out = page_text.with_main_text(df, model)
    assert out.columns == ["page_id", "html", "text", "n_chars"]
    assert [(r["text"], r["n_chars"]) for r in out.orderBy("page_id").collect()] == [("", 0)] * 6
    assert page_text.with_main_text(df.limit(0), page_text.fit(df.limit(0))).count() == 0


def test_stored_pages_give_their_articles(spark, data_dir):
    """The stored pages hold their main text, and nothing else, in one article of headings and paragraphs."""
    got = {r["page_id"]: r for r in page_text.page_texts(spark, data_dir).collect()}
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search("<article>(.*?)(</article>|$)", page["html"] or "<article>", re.DOTALL)[1]
        texts = (" ".join(unescape(re.sub("</?b>", "", part.replace("<br>", " "))).split()) for part in re.split("</?(?:p|h1)>", article))
        expected = "\n".join(t for t in texts if t)
        row = got[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (page["url"], expected, len(expected))
