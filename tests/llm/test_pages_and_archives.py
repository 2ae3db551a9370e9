"""Main text of pages, fixity audits and vector search against plain versions."""

import hashlib
import html
import re

import numpy as np
import pytest

from dexlens.llm import max_score
from dexlens.llm.fixity import audit_replicas
from dexlens.llm.max_score import top_inner_products, whole_numbers
from dexlens.llm.page_text import deduce_templates, extract_text, main_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<article><h1>A</h1><p>b<b>c</b>\n d<p>e<br>f</article><footer>x</footer>", "A bc d e f"),
        ("<article><p>a<div class='comments'><p>hi</div><form>q</form>b</article>", "a b"),
        ("<body class='has-sidebar'><div class=sidebar>x</div><main>a &lt;b&gt; 1 < 2</main>", "a <b> 1 < 2"),
        ("<div class='page with-menu'><nav>n</nav><article>a</article></div>", "a"),
        ("<header>h</header><aside>s</aside><p>a<!-- <p>c --><script>'<p>'</script> b<style>x", "a b"),
        ("<article><header><h1>T</h1></header><p hidden>x</p>a<p title='>'>b</article>", "T a b"),
        ("<p>a</p></article></div>b<3 <p", "a b<3 <p"),
        ("<body class='overflow-hidden' style='overflow:hidden'><article aria-hidden=false>a</article>", "a"),
        ("<p data-note='display:none' title='hidden'>a<p hidden=until-found>b<p style='color:red; display: block'>c", "a b c"),
        ("<article class='post category-social'><h2 id=related-work>a</h2><section id=search-results>b</section></article><p>x", "a b"),
        ("<article><div class='entry-content no-sidebar'>a</div><h3 class=related>b</h3><div class='box related'>x</div></article>", "a b"),
        ("<article>a</article><div id=comments><article class=comment-body>x</article></div>", "a"),
        ("<p HIDDEN>x<p hidden=''>x<p aria-hidden='true'>x<p style='color:red;display : none'>x<p>a", "a"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_template_slots_go_where_no_article_is_marked(spark):
    layout = "<html><body><div class=top>Our site</div><div class=body><p>story {0}</p></div><div class=end><i>All rights</i></div>"
    rows = [(i, f"http://a.example/{i}", layout.format(i), "x") for i in range(5)]
    rows += [(10, "http://b.example/", layout.format(10), "x"), (11, None, layout.format(11), "x"), (12, "http://a.example/9", None, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    found = {r.page_id: r.text for r in extract_text(df, deduce_templates(df)).collect()}
    whole = "Our site story {} All rights"
    assert found == {**{i: f"story {i}" for i in range(5)}, 10: whole.format(10), 11: whole.format(11), 12: ""}
    assert extract_text(df.limit(0), deduce_templates(df.limit(0))).count() == 0


def test_template_decides_on_pages_with_marked_elements(spark):
    story = "<div class=story><p>a long story number {0} of this host</p></div>"
    cards = "<article class=card>teaser {0}</article>"
    layout = "<html><body><div class=top>Our site</div>{}<div class=end>All rights</div>"
    boxed = "<article><div class=promo>Write to us</div><h2>Method</h2><p>story {0} of the host</p><p>Enjoy.</p></article>"
    related = "<article><p>story {0} of the host</p>{1}</article><div class=ad>buy {0}</div>"
    copy = "<article><p>one story</p><div class=x><i>its end</i></div></article><div class=date>{0}</div>"
    rows = [(i, f"http://{host}.example/{i}", layout.format(body.format(i, "<div class=related>work</div>" if i == 2 else "")))
            for host, body in {"div": story + cards, "cards": story + cards * 2, "boxed": boxed, "own": related, "copy": copy}.items() for i in range(4)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r.url[7:].replace(".example", ""): r.text for r in extract_text(df, deduce_templates(df)).collect()}
    for i in range(4):
        long = f"a long story number {i} of this host"
        assert found[f"div/{i}"] == f"{long} teaser {i}"
        assert found[f"cards/{i}"] == f"{long} teaser {i} teaser {i}"
        assert found[f"boxed/{i}"] == f"Method story {i} of the host Enjoy."
        assert found[f"own/{i}"] == f"story {i} of the host" + " work" * (i == 2)
        assert found[f"copy/{i}"] == "one story its end"


def test_pages(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/pages.parquet")
    for r in extract_text(pages.withColumn("source", pages.html), deduce_templates(pages)).collect():
        article = re.search("<article>(.*)</article>", r.source, re.S)[1]
        assert r.text == " ".join(html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))).split())


def test_fixity_audit_finds_every_difference(spark):
    ours = {("a", i * 90_000): f"record {i}" for i in range(300)} | {("b", 0): "x", ("c", 5): None, ("d", 2**49): "far"}
    theirs = ours | {("a", 90_000): "recorD 1", ("a", 26_910_000): "", ("c", 7): "new", ("b", 1): "y"}
    del theirs["d", 2**49], theirs["a", 900_000]
    frames = [spark.createDataFrame([(*k, v, 1) for k, v in side.items()], "archive string, offset long, payload string, node int") for side in (ours, theirs)]
    digest = lambda side, k: hashlib.sha256((side[k] or "").encode()).hexdigest() if k in side else None
    found = {(r.archive, r.offset): (r.finding, r.hash, r.replica_hash) for r in audit_replicas(*frames).collect()}
    kind = lambda k: "missing" if k not in theirs else "extra" if k not in ours else "changed"
    assert found == {k: (kind(k), digest(ours, k), digest(theirs, k)) for k in ours | theirs if digest(ours, k) != digest(theirs, k)}
    assert audit_replicas(frames[0], frames[0]).count() == 0
    assert audit_replicas(frames[0], frames[0].limit(0)).count() == len(ours)


def test_best_inner_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 24)) * rng.gamma(1, size=(5000, 1))
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(9001, None, 0), (9002, [float("nan")] * 24, 0), (9003, [None] * 24, 0), (9004, [float("inf")] * 24, 0), (9005, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(6)
    whole = whole_numbers(df)
    found = {}
    for r in top_inner_products(whole, "vec_id % 100 = 0", k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id, r.score
    numbers = np.vstack([np.floor(1024 * vectors), np.zeros((1, 24))]).astype(np.int64)
    ids = np.append(np.arange(5000), 9005)
    assert len(found) == 50
    for q, best in found.items():
        scores = numbers @ numbers[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        assert best == {n: (ids[i], scores[i]) for n, i in enumerate(order, 1)}
    few = whole.where("vec_id < 3")
    assert top_inner_products(few, "true").count() == 6
    assert top_inner_products(few, "false").count() == top_inner_products(whole.limit(0), "true").count() == 0


def test_search_tasks_follow_the_input(spark, monkeypatch):
    monkeypatch.setattr(max_score, "SHARD", 4)
    vectors = spark.range(400).selectExpr("id AS vec_id", "array(id % 7, id % 11) AS vector")
    found = top_inner_products(vectors, "vec_id % 2 = 0", k=1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert max(int(n) for n in re.findall(r"[pP]artitioning\([^\n]*?(\d+)\)", plan)) <= 8
    assert found.count() == 200


def test_repeated_rows_and_large_components(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-(10**8), 10**8, size=(900, 6))
    vectors[5] = vectors[4]
    ids = np.arange(900) // 2
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    found = {}
    for r in top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4), "vec_id < 5", k=7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q, best in found.items():
        want = []
        for own in np.flatnonzero(ids == q):
            scores = vectors @ vectors[own]
            order = [i for i in np.lexsort((ids, -scores)) if i != own][:7]
            want += [(n, ids[i], scores[i]) for n, i in enumerate(order, 1)]
        assert sorted(best) == sorted(want)
    assert len(found) == 5
