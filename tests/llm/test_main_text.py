import html
import re

from pulsewire.llm import main_text as m

ODD = {
    "": "", "plain &lt;text&gt;": "plain <text>", "<p>A&nbsp; b<i>c</i><br>d<p>e": "A bc d\ne",
    "<script>'<p>no</p>'</script><style>p{}</style><p>yes": "yes", "<!-- <p>no</p> --><p>yes</p><!-- open": "yes",
    '<div class="x cookie-notice">no</div><p title="a > b">yes</p><div hidden>no</div>': "yes",
    "<article><h1>T</h1><p>one<p>two<section id=comments><p>no</p></section><form><p>no</form></article>": "T\none\ntwo",
    "<table><tr><td>a<td>b<tr><td>c</table><ul><li>1<li>2</ul>": "a b\nc\n1\n2", "3 < 4 & 5 <b>x</b": "3 < 4 & 5 x",
    '<p>a<a href="x>b</p><p>c': None, "<p>" * 3000 + "deep": "deep", "<div>" * 3000 + "deep": "deep", "<" * 20_000: None, "<p>" + "é " * 100_000: "é " * 99_999 + "é",
}


def test_odd_pages(spark):
    pages = list(ODD) + [None, list(ODD)[2], list(ODD)[2]]
    frame = spark.createDataFrame([(i, None, x, i) for i, x in enumerate(pages)], "host int, url string, html string, templates int").repartition(3)
    out = m.main_texts(frame)
    assert out.columns == ["host", "url", "templates", "text"]
    got = {r.host: r.text for r in out.collect()}
    assert all(got[i] == want for i, want in enumerate(ODD.values()) if want is not None)
    assert got[len(ODD)] == "" and got[len(ODD) + 1] == got[len(ODD) + 2] == got[2] and len(got) == len(pages)


def test_what_recurs_on_a_site_goes(spark):
    page = lambda i, story: f"<body><div><p>Daily News &amp; more</p></div><div><p>Story {i}</p><div>{story}</div></div><section>All rights reserved.</section></body>"
    rows = [(f"http://a.example/{i}", page(i, f"Text {i}.")) for i in range(12)]
    rows += [(f"http://b.example/{i}", page(1, "Text.")) for i in range(12)]  # one page under many urls
    rows += [(f"http://c.example/{i}", f"<div><p>{i}</p></div><article><p>Same words</p><div>Same box</div></article>") for i in range(12)]
    rows += [(f"http://d.example/{i}", f"<article><p>Same words</p><p>{i}</p><div>Join us today</div></article>") for i in range(12)]
    got = {r.url: r.text for r in m.main_texts(spark.createDataFrame(rows, "url string, html string").repartition(3)).collect()}
    for i in range(12):
        assert got[f"http://a.example/{i}"] == f"Story {i}\nText {i}."
        assert got[f"http://b.example/{i}"] == "Daily News & more\nStory 1\nText.\nAll rights reserved."
        assert got[f"http://c.example/{i}"] == f"{i}\nSame words\nSame box"
        assert got[f"http://d.example/{i}"] == f"Same words\n{i}"


def test_what_recurs_on_few_pages_of_a_large_site_goes(spark):
    rows = [(f"http://a.example/{i}", f"<div><p>Story {i}</p></div>" + "<div>Visit our shop</div>" * (i % 20 == 0)) for i in range(100)]
    got = {r.url: r.text for r in m.main_texts(spark.createDataFrame(rows, "url string, html string").repartition(3)).collect()}
    assert got == {url: f"Story {i}" for i, (url, _) in enumerate(rows)}


def test_article_text_is_kept(spark):
    pages = {
        "<body><div class='content no-sidebar'><article><p>{i}</p></article></div></body>": "{i}",
        "<form class=page><div class='main nav'><main><p>{i}</p></main></div><nav>Home</nav></form>": "{i}",
        "<article><h2 id='related-work'>Related work</h2><div class='social-policy-table'>Policy {i}</div></article>": "Related work\nPolicy {i}",
        "<main><p>{i}</p></main><div class='related-posts'><article>Read more {i}</article></div><div class='ad-slot-3'>Buy {i}</div>": "{i}",
        "<h2>Summary</h2><p>{i}</p><ul><li>Yes</li><li>{i}</li></ul><div><h2>Contact</h2></div>": "Summary\n{i}\nYes\n{i}",
    }
    rows = [(f"http://{k}.example/{i}", page.replace("{i}", f"text {i}")) for k, page in enumerate(pages) for i in range(9)]
    got = {r.url: r.text for r in m.main_texts(spark.createDataFrame(rows, "url string, html string").repartition(3)).collect()}
    for k, want in enumerate(pages.values()):
        assert [got[f"http://{k}.example/{i}"] for i in range(9)] == [want.replace("{i}", f"text {i}") for i in range(9)]


def test_query_over_tables(spark, data_root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    got = m.page_texts(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        article = re.search("<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        parts = (" ".join(html.unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split("</?(?:p|h1)>", article))
        assert r.text == "\n".join(x for x in parts if x) and r.n_chars == len(r.text)


def test_no_pages(spark):
    assert m.main_texts(spark.createDataFrame([], "url string, html string")).count() == 0
