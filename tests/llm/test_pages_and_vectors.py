"""Page and vector operators against brute force.  All pages and addresses are made up for these tests."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from geoweave.llm import metric_tree, url_reputation, warc

PAGE = "page_id bigint, url string, html string, host string"  # the last clashes with a new column


def judged(spark, rows, **options):
    df = spark.createDataFrame([(i, url, html, "mine") for i, (url, html) in enumerate(rows)], PAGE)
    return {r["page_id"]: r for r in url_reputation.judge(df, keep=["page_id"], **options).collect()}


def test_longest_rule_wins(spark):
    urls = ["http://a.example.org/es/1", "http://example.org/en/12?q", "http://example.org/x", "https://B.COM/fr/#x", "ftp://com/de/",
            "http://notcom/fr/", "no address", None, "http://x.com", "x://u://v/w"]
    got = judged(spark, [(u, "text") for u in urls])
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/x", "org/"),
        ("b.com", "/fr/", "com/fr/"), ("com", "/de/", "com/de/"), ("notcom", "/fr/", None), ("", "", None), ("", "", None),
        ("x.com", "", None), ("u:", "//v/w", None)]
    assert [got[i]["verdict"] for i in range(5)] == ["block", "block", "allow", "allow", "block"]


def test_reputation_borrows_from_the_domain(spark):
    rows = [(f"http://h{k % 40}.good.net/{k}", "fine text" if k % 49 else "#$%*" * 9) for k in range(2000)]
    rows += [(f"http://h{k % 40}.bad.net/{k}", "#$%*" * 9 if k % 11 else "fine text") for k in range(2000)]
    rows += [("http://new.good.net/", None), ("http://new.bad.net/", None), ("http://once.good.net/", "#$%*" * 9)]
    got = judged(spark, rows, rules=())
    assert {got[k]["verdict"] for k in range(2000)} == {"allow"} and {got[k]["verdict"] for k in range(2000, 4000)} == {"block"}
    assert got[4000]["bad_rate"] < 0.2 < 0.7 < got[4001]["bad_rate"]
    assert 0.02 < got[4002]["bad_rate"] < 1  # one bad page is not enough for a rate of 1


def test_no_pages(spark):
    assert judged(spark, []) == {}


@pytest.mark.parametrize("page", [128, 4])
def test_nearest_match_brute_force(spark, monkeypatch, page):
    monkeypatch.setattr(metric_tree, "PAGE", page)
    monkeypatch.setattr(metric_tree, "BLOCK", 7)
    rng = np.random.default_rng(9)
    vectors = rng.normal(0, 0.2, (400, 12)).round(2)
    vectors[100:180] = vectors[100]  # ties
    vectors[5] *= 20
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0, None] * 6), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (None, [0.1] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in
           metric_tree.nearest(df, df.filter("vec_id % 20 = 0")).collect()}
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    whole = np.concatenate([whole, np.zeros((1, 12), int)])  # the vector without components
    ids = np.array([*range(400), 901])
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:5]
        assert [got[query, rank + 1] for rank in range(5)] == [(ids[k], scores[k]) for k in order]
    assert len(got) == 20 * 5
    assert metric_tree.nearest(df.limit(0), df).count() == metric_tree.nearest(df, df.limit(0)).count() == 0


def test_long_vectors_match_integer_products(spark):
    """Components of millions and far beyond, beside ordinary ones; scores past 64 bits end there."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (300, 8)) * rng.choice([1, 5e6, 3e8, 1e13], (300, 1), p=[0.6, 0.2, 0.1, 0.1])
    vectors[7], vectors[20] = 6_000_000.25, 1e300
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = metric_tree.nearest(df.repartition(3), df.filter("vec_id % 10 = 0")).collect()
    whole = [[math.floor(Fraction(x) * 256) for x in v] for v in vectors.tolist()]
    for query in range(0, 300, 10):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in enumerate(whole) if i != query]
        capped = sorted((max(-(2 ** 63 - 1), min(2 ** 63, s)), i) for s, i in scores)[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert [r[2] for r in own] == [-s for s, _ in capped]
        if all(s > -(2 ** 63 - 1) for s, _ in capped):
            assert [r[1] for r in own] == [i for _, i in capped]


def test_archives_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 3)
    rng = random.Random(10)
    bodies = [None, "", "short", "é" * 50, "<p>" + "x" * 200, "y" * 99, "y" * 100]
    pages = [(i, f"http://h{rng.randrange(4)}.example.org/a b?{rng.randrange(5)}\r\nX: y", rng.choice(bodies), "") for i in range(90)]
    pages += [(90, None, "z" * 500, ""), (91, "no address", "z" * 500, ""), (None, "http://x.org/", "z" * 500, ""), pages[7]]
    df = spark.createDataFrame(pages, PAGE).repartition(3)
    parts = warc.write_index(warc.write_archives(df, scratch_dir), scratch_dir + "/index")
    keys = df.select(warc.index_key(df["url"], df["page_id"]).alias("key"))
    got = warc.look_up(keys, parts).collect()
    first = {}
    for page, _, html, _ in pages:
        if page is not None:
            first[html] = min(page, first.get(html, page))

    def expected(page, html):
        body = (html or "").encode()
        refers = len(body) >= 100 and page != first[html]
        return (str(page), len(body), sha256(body).hexdigest(), "revisit" if refers else "response",
                first[html] if refers else None, None if refers else body)

    assert sorted(map(repr, (expected(p, h) for p, _, h, _ in pages))) == sorted(
        repr((str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
              None if r["payload"] is None else bytes(r["payload"]))) for r in got)
    absent = spark.createDataFrame([("org,nowhere)/ 1",), ("",)], "key string")
    assert warc.look_up(absent, parts).count() == 0


def test_no_archives(spark, scratch_dir):
    parts = warc.write_index(warc.write_archives(spark.createDataFrame([], PAGE), scratch_dir), scratch_dir + "/index")
    assert parts == [] and warc.look_up(spark.createDataFrame([("a",)], "key string"), parts).count() == 0
