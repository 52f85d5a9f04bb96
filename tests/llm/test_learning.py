"""Language identification and main text extraction."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from xml.etree import ElementTree

import numpy as np

from tillspark.llm import language, main_text

from .rows import documents


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language.language_labels(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == labels[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in held)


def test_gradients_match_differences():
    model = language.ByteGru(3, hidden=4)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    data, mask = language.side_by_side([b"hello there", "Ärger".encode(), b"x"])
    labels = np.arange(3)
    loss = lambda: -(np.log(model.predict(data)[:, labels, labels]) * mask).sum() / mask.sum()
    found = model.gradients(data, mask, labels)
    for name, place in (("ahead_input", (3, 101)), ("back_state", (9, 2)), ("output", (1, 5)), ("bias", (1, 0))):
        weights, old = model.weights[name], model.weights[name][place]
        weights[place] = old + 0.02
        more = loss()
        weights[place] = old - 0.02
        less = loss()
        weights[place] = old
        assert abs((more - less) / 0.04 - found[name][place]) < 1e-4


def test_texts_without_letters_or_labels(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "word")])
    assert {r.lang_pred for r in language.identify(docs, *language.train_model(docs.limit(0))).collect()} == {"und"}
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, *language.train_model(docs)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "xx"}
    marks = spark.createDataFrame([(i, mark) for i, mark in enumerate("½²Ⅷ①1_")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(marks, *language.train_model(docs)).collect()} == {"und"}


def _page(i: int, body: str) -> tuple:
    return i, f"https://site.example/{i}", f"<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav>{body}</body></html>"


def test_main_text_of_odd_pages(spark):
    pages = [_page(1, "<article><h1>Title</h1><p>Some&nbsp;<b>bo</b>ld &amp; <i>text<p>next\n one<br>line</article><footer>x</footer>"),
             _page(2, "<div class='cookie-notice'>Accept</div><div>Body <script>if (a<b) x('</p>')</script>text</div><aside>ad</aside>"),
             (3, None, None), (4, "not an address", ""), (5, "https://x.example", "plain < text"), (6, None, "<p>a<div class=comments>no")]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "Title Some bold & text next one line", 2: "Body text", 3: "", 4: "", 5: "plain < text", 6: "a"}


def test_content_repeated_over_a_site_is_cut(spark):
    pages = [_page(i, f"<div class=strap>Buy now</div><div class=story>Story number {i}</div>") for i in range(20)]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"Story number {i}" for i in range(20)}


def test_much_copied_article_is_no_template(spark):
    story = lambda i: f"<article><h1>Title {i}</h1><p>Story number {i}</p></article>"
    pages = [_page(i, story(max(i, 380))) for i in range(400)]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {max(i, 380)} Story number {max(i, 380)}" for i in range(400)}


def test_importance_does_not_depend_on_the_size_of_the_host(spark):
    pages = spark.range(40000).selectExpr(
        "concat('host', id % 2) AS host", "id DIV 2 AS i").where("host = 'host0' or i < 100").selectExpr(
        "host", "concat('<div class=strap>Buy</div><h1>Part ', i % 4, '</h1><p>Story ', i, '</p>') AS html")
    assert {r.host: r.cut for r in main_text.unimportant_branches(pages).collect()} == {"host0": ["/div.strap"], "host1": ["/div.strap"]}


def _texts(spark, pages):
    return {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}


def test_names_that_only_resemble_page_furniture(spark):
    bodies = ["<div class='has-sidebar'><article><p>Story</p></article></div>",
              "<article><div class='post-header'><h1>Title</h1></div><div class=header>By me</div><p>Story</p></article>",
              "<div class='share-price'>12.50</div><p>Story</p>",
              "<form id=page><div class=sidebar><main><p>Story</p></main></div><p>Search</p></form>",
              "<header><h1>Site</h1></header><p>Story</p><div class='site-footer'>Imprint</div>"
              "<div id=comments-list><article><p>First!</p></article></div>",
              "<article><p>Story</p></article><section class=comments><article class=comment><p>First!</p></article></section>"]
    assert _texts(spark, [_page(i, b) for i, b in enumerate(bodies)]) == {
        0: "Story", 1: "Title By me Story", 2: "12.50 Story", 3: "Story", 4: "Story", 5: "Story"}


def test_branches_equal_those_of_a_plain_tree(spark):
    """Random pages of invented elements, judged node by node from the leaves up."""
    rng = random.Random(3)
    fixed = "<div class=a><ul><li>Home</li><li>Help</li></ul></div>"
    bodies = [fixed + "".join(f"<div class=b{'x' * rng.randint(0, 2)}>" + f"<p>{rng.choice('uvw')}</p>" * rng.randint(1, 2) + "</div>"
                              for _ in range(2)) + "<div class=c><h2>Offer</h2>" + f"<h3>{'n' if i % 30 else 'o'}</h3></div><p>{i}</p>"
              for i in range(60)]
    seen: dict[str, dict[str, list]] = {}
    for body in bodies:
        root = ElementTree.fromstring(re.sub(r"class=(\w+)", r"class='\1'", f"<x>{body}</x>"))
        page: dict[tuple, list] = {}

        def walk(node, path):
            if (node.text or "").strip():
                page.setdefault((path, "text"), []).append(node.text)
            for child in node:
                look = child.tag + ("." + child.get("class") if child.get("class") else "")
                page.setdefault((path, "children"), []).append(look)
                walk(child, f"{path}/{look}")

        walk(root, "")
        for (path, kind), shown in page.items():
            seen.setdefault(path, {}).setdefault(kind, []).append(tuple(shown))

    def own(path):
        best = 0.0
        for versions in seen[path].values():
            shares = [c / len(versions) for c in Counter(versions).values()]
            best = max(best, 1.0 if len(versions) < 10 else min(1.0, -sum(s * math.log(s) for s in shares) / math.log(10)))
        return best

    expected = {path: max(own(p) for p in seen if p == path or p.startswith(path + "/")) for path in seen}
    tree = main_text.style_tree(spark.createDataFrame([("h", b) for b in bodies], "host string, html string"))
    found = {r.path: r.importance for r in tree.collect()}
    assert found.keys() == expected.keys() and all(abs(found[p] - expected[p]) < 1e-9 for p in found)
    cut = {p for p in found if found[p] < main_text.IMPORTANCE}
    assert cut == {"/div.a", "/div.a/ul", "/div.a/ul/li", "/div.c", "/div.c/h2", "/div.c/h3"}
