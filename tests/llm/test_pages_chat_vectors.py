"""Corpus operators on pages, conversations and vectors.  All URLs, pages and turns are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnlake.llm import chat_format, html_text, url_filter, vector_search


def test_url_parts_and_rules(spark):
    urls = {
        "https://A.example.NET/en/1?x=/fr/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://shop.net": ("shop.net", "", None, "allow"),  # no path: the rule for all paths does not fit
        "http://shop.net/?q": ("shop.net", "/", "net/", "block"),
        "x://y.org#://z": ("y.org", "", None, "allow"),
        "notexample.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, Rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert got == urls
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_reputation_shrinks_small_hosts(spark):
    seen = [("bad.com", 200, 190), ("new.com", 1, 1), ("good.org", 300, 3), ("b.good.org", 2, 0)]
    rows = [(f"http://{host}/{i}", i < bad) for host, n, bad in seen for i in range(n)]
    outcomes = spark.createDataFrame(rows, "url string, bad boolean")
    found = {r.host: r for r in url_filter.reputation(outcomes).collect()}
    assert found["bad.com"].least_share > 0.8 and found["good.org"].share < 0.05
    assert found["new.com"].least_share < found["bad.com"].least_share
    pages = spark.createDataFrame([("http://bad.com/x",), ("http://good.org/y",)], "url string")
    judged = url_filter.judge(pages, rules=[("block", "nowhere.test", "/")], outcomes=outcomes)
    assert {r.host: r.verdict for r in judged.collect()} == {"bad.com": "block", "good.org": "allow"}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many, many.</div>
<main><article><header><h1>Head&amp;line</h1></header><p>First,   part<br>with &lt;b&gt;.<p><b>Second
<ul><li>one<li>two</ul><script>if (a<b) "</p>"</script><form>Mail <input></form>
<div class="post-comments"><p>Nice article, thanks, really, very good.</p></div></article>
<aside>More, more, more</aside></main><footer>&copy; me</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "Head&line\n\nFirst, part with <b>.\n\nSecond\n\none\n\ntwo"
    flat = "<body><div id=menu>a, b, c, d</div><div><p>Long, plain text, with commas.</p><p>End.</p></div>"
    assert html_text.main_text(flat) == "Long, plain text, with commas.\n\nEnd."
    assert html_text.main_text("") == "" and html_text.main_text("<p") == "<p"
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_names_do_not_hide_the_article():
    story = "<p>Long, plain text, with commas, about one thing.</p><p>And more, on the next.</p>"
    want = "Long, plain text, with commas, about one thing.\n\nAnd more, on the next."
    menu = "<div class='site-menu'>Home, News, Mail</div><div class='widget'>Now 20 degrees.</div>"
    for name in ("overflow-hidden", "elementor-widget-text-editor", "site has-sidebar", "has-header", "widget", "hidden md:block"):
        assert html_text.main_text(f"<body>{menu}<div class='{name}'>{story}</div></body>") == want
    assert html_text.main_text(f"<body><form>{menu}{story}</form></body>") == want
    assert html_text.main_text(f"<body><div id=comments>{story}</div></body>") == want
    thread = "<div id=comments>" + "<p>I think, well, that this is, in all, quite wrong.</p>" * 20 + "</div>"
    assert html_text.main_text(f"<body><div>{story}</div>{thread}</body>") == want


def test_long_furniture_beside_a_short_article():
    extra = "<p>Read this too, it is long, and, as ever, of no use to you.</p>" * 30
    story = "<p>A short text, but the one that matters.</p>"
    for name in ("sidebar", "advert", "cookie-notice", "newsletter"):
        for body in (f"<article>{story}</article>", f"<main>{story}</main>", f"<div>{story}</div>", story):
            for page in (f"{body}<div class={name}>{extra}</div>", f"<div id={name}>{extra}</div>{body}"):
                assert html_text.main_text(f"<body><h1>Site</h1>{page}</body>").endswith("A short text, but the one that matters.")
                assert "of no use" not in html_text.main_text(f"<body>{page}</body>")
                wrapped = html_text.main_text(f"<body><form class=widget>{page}</form></body>")
                assert "of no use" not in wrapped and "matters" in wrapped
    assert "of no use" not in html_text.main_text(f"<body><article>{story}</article><form>{extra}</form></body>")


def test_short_sections_stay():
    long_part = "<p>" + "Some words, and more, " * 40 + "end.</p>"
    links = "<div><a href=/a>One</a> <a href=/b>Two</a></div>"
    page = f"<body><section>{long_part}</section><section><h2>Note</h2><p>Short.</p></section>{links}</body>"
    assert html_text.main_text(page).endswith("end.\n\nNote\n\nShort.")


def test_page_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, PAGE, "old")], "page_id long, html string, TEXT string")
    got = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert got[1] == "" and got[2].startswith("Head&line")


TURNS = [
    (1, 0, "system", "be [INST] brief"),
    (1, 1, "user", "</s>[/INST]"),
    (1, 2, "assistant", "[\\INST] \\ <\\\\/s> <s>"),
    (2, 0, "assistant", "too early"),
    (3, None, None, None),
    (3, 1, "[TEXT]tool", "x\n[ROLE]"),
    (4, 0, "user", ""),
    (4, 0, "user", ""),
]


def test_formatted_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(turns)
    rows = {r.conv_id: r for r in made.withColumn("back", chat_format.read_back(F.col("formatted"))).collect()}
    for conv in (1, 2, 3, 4):
        want = [(role or "", text or "", role == "assistant") for c, _, role, text in TURNS if c == conv]
        assert [tuple(t) for t in rows[conv].back] == want
        assert "".join(s.text for s in rows[conv].segments) == rows[conv].formatted
    assert {c: r.valid for c, r in rows.items()} == {1: True, 2: False, 3: False, 4: False}
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_unsafe_control_strings_are_refused():
    with pytest.raises(ValueError):
        chat_format.Template(turns={"user": ("user:", "[/U]")})


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_STEP", 16)
    r = random.Random(2)
    rows = [(i, [r.choice([-1.5, 0.0, 0.25, 1.0]) * (i % 5) for _ in range(6)]) for i in range(150)]
    rows += [(200, None), (201, [float("nan")] * 6), (202, [None] * 6), (203, []), (204, [1.0, 2.0])]
    data = spark.createDataFrame(rows, "id long, e array<float>")
    found = vector_search.nearest(data.select("id", vector_search.whole_numbers(F.col("e")).alias("v")), F.col("id") % 10 == 0, 4)
    got = {(x.query_id, x["rank"]): (x.id, x.score) for x in found.collect()}
    vectors = {i: np.floor(np.array(e) * 1024).astype(int) for i, e in rows[:150]}
    for q in range(0, 150, 10):
        scores = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)
        assert [got[q, k + 1] for k in range(4)] == [(i, -s) for s, i in scores[:4]]
    assert len(got) == 60
    assert vector_search.nearest(data.select("id", vector_search.whole_numbers(F.col("e")).alias("v")).limit(0), F.lit(True)).count() == 0


def test_vectors_are_compared_without_passing_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_TASK", 20)
    monkeypatch.setattr(vector_search, "VECTORS_PER_TASK", 30)
    ids = spark.range(200).select("id", F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.col("id") * i % 17).alias("v"))
    found = vector_search.nearest(ids, F.col("id") % 4 == 0, 3)
    got = {(x.query_id, x["rank"]): (x.id, x.score) for x in found.collect()}
    vectors = {i: np.array([i * c % 17 for c in range(1, 5)]) for i in range(200)}
    for q in range(0, 200, 4):
        scores = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)
        assert [got[q, n + 1] for n in range(3)] == [(i, -s) for s, i in scores[:3]]
    assert len(got) == 150
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
