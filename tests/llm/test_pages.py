"""Page operators on small made-up pages and URLs."""

import contextlib
import io
import math
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from catshift.llm.main_text import extract_main_text, main_texts
from catshift.llm.url_filter import filter_urls, learn_url_model, score_urls


def test_article_without_page_furniture():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, really.</div>
    <article><h1>Big &amp; small</h1><p>First  line,<br>with <b>bold <i>text</b>.<p>Second&nbsp;one, unclosed
    <div class="ad">Buy</div><ul><li>Item one<li>Item two</ul><form><input>Send</form></article>
    <section id="comments"><p>I, for one, liked it very much indeed, thanks!</p></section>
    <aside><p>Other, longer, more, text, with, commas</p></aside><footer>c 2020</footer>"""
    assert extract_main_text(page) == "Big & small\nFirst line, with bold text.\nSecond one, unclosed\nItem one\nItem two"


def test_plain_containers_and_broken_pages():
    body = "".join(f"<p>Paragraph {i}, with some words, and more.</p>" for i in range(3))
    links = "<div>" + "<a href='x'>link, link, link</a> " * 9 + "</div>"
    assert extract_main_text(f"<div>{links}<div>{body}</div></div>").count("\n") == 2
    assert extract_main_text("") == extract_main_text("<nav>a</nav>") == extract_main_text("<![x") == ""
    assert extract_main_text("<p>cut <b") .startswith("cut")
    assert extract_main_text("<div>" * 5000 + "deep") == "deep"


def test_title_lead_and_short_sections_beside_the_body():
    body = "".join(f"<p>Paragraph {i}, with some words, and more, and more.</p>" for i in range(9))
    page = f"""<div><h1>Title</h1><p>Lead</p>Bare text<div>{body}</div><section><p>Short end</p></section>
    <ul><li><a href="x">Elsewhere</a></ul><div><a href="y">More pages</a></div></div>"""
    lines = extract_main_text(page).split("\n")
    assert lines[:3] == ["Title", "Lead", "Bare text"] and lines[-1] == "Short end" and len(lines) == 13


def test_wrappers_named_after_furniture_keep_their_article():
    beside = "<div class='sidebar'><p>Other, longer, text, with, commas</p></div>"
    for name in ("content has-sidebar", "with-comments", "no-sidebar"):
        assert extract_main_text(f"<div class='{name}'><article><p>Text</p></article>{beside}</div>") == "Text"
        assert extract_main_text(f"<div class='{name}'><div><p>{'Text, ' * 20}</p></div>{beside}</div>").startswith("Text")
    replies = "<article class='comment'><p>I, for one, liked it, very, much</p></article>" * 5
    assert extract_main_text(f"<article><p>Text</p><div id='comments'>{replies}</div></article>") == "Text"


def test_title_and_further_articles_beside_an_article():
    page = "<main><h1>Title</h1><p>Lead</p><article><p>One, two.</p></article><article><p>Three.</p></article></main>"
    assert extract_main_text(page) == "Title\nLead\nOne, two.\nThree."
    assert extract_main_text("<body><p>Site</p><article><p>One, two.</p></article><article><p>Three.</p></article>") == "One, two.\nThree."


def test_sections_named_like_furniture():
    work = "Earlier studies of the same rivers found that floods had become more common."
    page = "<article><p>Text</p><section class='{}'><p>{}</p></section></article>"
    for name in ("related-work", "social-history"):
        assert extract_main_text(page.format(name, work + " More.")) == f"Text\n{work} More."
    assert extract_main_text(page.format("related-posts", f"<a href='x'>{work}</a>" * 2)) == "Text"
    for name in ("cookie-notice", "ad", "comments", "advert banner"):
        assert extract_main_text(page.format(name, work * 2)) == "Text"
        assert extract_main_text(f"<body><div class='{name}'><p>{work}</p></div></body>") == ""


def test_deep_pages_take_linear_time():
    start = time.process_time()
    assert extract_main_text("<div>x" * 100_000).count("x") == 100_000
    assert extract_main_text("<div>" * 50_000 + "x</b>" * 50_000)
    assert time.process_time() - start < 30


def test_no_pages_give_no_texts(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "<p>é</p>", "x"), (2, None, "<p>é</p>", "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted(map(tuple, main_texts(pages).collect()), key=str) == [(1, "u", "", 0), (2, None, "é", 1), (2, None, "é", 1)]


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    urls = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://notexample.com/en/#f": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/": ("x.net", "/es/", "net/es/", "block")}
    learned = [f"http://good{i}.com/article/{i}" for i in range(60)] + [f"http://casino{i}.net/es/win{i}" for i in range(60)]
    asked = ["http://good7.org/article/3", "http://casino9.org/es/win4", None, "no scheme", "http://com?x"]
    rows = list(enumerate([*urls, *asked, *learned]))
    got = {row["page_id"]: row for row in filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [tuple(got[i][name] for name in ("host", "path", "rule", "verdict")) for i in range(4)] == list(urls.values())
    assert [got[i]["verdict"] for i in (4, 5)] == ["allow", "block"] and got[4]["rule"] is None
    assert [(got[i]["host"], got[i]["path"]) for i in (6, 7, 8)] == [("", ""), ("", ""), ("com", "")]
    assert len(got) == len(rows)
    empty = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(empty).count() == 0


def test_url_scores_match_exact_counts(spark):
    draw = random.Random(4)
    urls = [f"http://{draw.randrange(10**9):x}.{draw.choice(['com', 'net/fr', 'org'])}/é{draw.randrange(10**9)}"
            for _ in range(400)] + [None, "", "http://a.com/" + "ab" * 5000]
    docs = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("part", F.expr("page_id % 3"))
    labels = {i: "allow" if ".com/" in (url or "") else "block" for i, url in enumerate(urls) if i % 2}
    learned = spark.createDataFrame([(urls[i], label) for i, label in labels.items()], "url string, ruled string")
    counts = {"allow": Counter(), "block": Counter()}

    def contexts(url):
        data = (url or "").encode()
        return [[(data[max(0, i - n):i], n, data[i:i + 1]) for n in range(6)] for i in range(len(data))]

    for i, label in labels.items():
        for orders in contexts(urls[i]):
            for before, n, following in orders:
                counts[label].update([(before, n), (before, n, following)])
    for row in score_urls(docs, learn_url_model(learned)).collect():
        total = 0.0
        for orders in contexts(row["url"]):
            chance = dict.fromkeys(counts, 1 / 256)
            for before, n, following in orders:
                for label, seen in counts.items():
                    chance[label] = (seen[before, n, following] + chance[label]) / (seen[before, n] + 1)
            total += math.log(chance["allow"]) - math.log(chance["block"])
        assert math.isclose(row["score"], total / max(1, len((row["url"] or "").encode())), abs_tol=1e-9)


def test_contexts_of_small_url_tables_are_not_broadcast(spark):
    # Spark knows the size of a range, and takes what Python makes of it for as small.
    urls = spark.range(9).select(F.col("id").alias("part"), F.format_string("http://a%s.com/", "id").alias("url"))
    scored = score_urls(urls, learn_url_model(urls.withColumn("ruled", F.lit("allow"))))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        scored.explain()
    assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()
    assert scored.count() == 9
