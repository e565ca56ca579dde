import pytest

from placetrail.llm.html_text import Page, extract_articles

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Caf&eacute; &amp; bar</h1><p>One <b>tw</b>o&nbsp; three<br>four<p>five<script>if (a<b) {"</p>"}</script>
<div class="ad">Buy now</div><form><p>Your name</form><ul><li>six<li>seven</ul></article>
<section id="comments"><article class="comment"><p>First!</p></article></section><footer>&copy; x</footer></body></html>"""


def test_article_without_the_rest():
    assert Page(PAGE).text(None) == ("Café & bar One two three four five six seven", "html/body.has-sidebar/article")


@pytest.mark.parametrize("source", ["", "<", "<p", "<!-- open", "<script>never closed", "</div></p>", "<a title='x>y", "<div " * 2000, "<div>" * 3000])
def test_broken_pages_have_a_text(source):
    assert isinstance(Page(source).text("html/body")[0], str)


def test_hosts_agree_on_a_path(spark):
    body = "<html><body><div class='post-{0}'><p>{1}</p></div><div class='extra'><p>{2}</p></div></body></html>"
    pages = [(i, "https://a.example/x", body.format(i, "long text " * 9, "short")) for i in range(5)]
    pages += [(5, "https://a.example/y", body.format(5, "brief words of text", "a brief aside")), (6, None, None), (7, "no url", "plain"), (7, "no url", "plain")]
    rows = extract_articles(spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "1 as path", "2 as host")).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == 9
    assert got[5].text == "brief words of text" and got[5].path == "html/body/div.post-#"
    assert (got[6].text, got[6].n_chars, got[7].text) == ("", 0, "plain")
    assert extract_articles(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


LONG = "The whole story is told in this sentence. " * 20


@pytest.mark.parametrize("body, text", [
    ("<main><h1>Title</h1><div class='intro'>A short intro</div><div class='text'><p>{0}</p></div></main>", "Title A short intro {0}"),
    ("<div class='content-with-sidebar'><p>{0}</p></div>", "{0}"),
    ("<div class='banner-layout'><p>{0}</p></div><div class='banner'>Sale</div>", "{0}"),
    ("<h1>Title</h1><div><p>An intro of its own.</p></div><div><h2 id='social-media'>Part</h2><p>{0}</p></div>", "Title An intro of its own. Part {0}"),
    ("<main><h1>Title</h1><article><p>{0}</p></article></main>", "Title {0}"),
    ("<article><p>Brief.</p></article><section class='comments'><p>{0}</p></section>", "Brief."),
    ("<div class='promo'>{0}</div><article><h1>Brief</h1></article>", "Brief"),
    ("<div><p>{0}</p></div><div><h3><a href='/n'>Next story</a></h3><p>More of it.</p></div>", "{0}"),
])
def test_nothing_of_the_article_is_lost(body, text):
    assert Page(f"<html><body>{body.format(LONG)}</body></html>").text(None)[0] == text.format(LONG.strip())


def test_a_host_path_must_hold_all_prose():
    page = Page(f"<body><article class='a'><p>{LONG}</p></article><article class='b'><p>{LONG}</p><p>End.</p></article></body>")
    assert page.text("body/article.a") == (f"{LONG}{LONG}End.", "body")
