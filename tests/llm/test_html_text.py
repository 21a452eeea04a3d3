import time

import pytest

from corpusmill.llm import html_text


def extract(spark, pages):
    rows = [(k, url, html, "other") for k, (url, html) in enumerate(pages)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in html_text.main_text(docs).collect()}


def test_article_only(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <nav><ul><li><a href="/">Menu</a></li></ul></nav><!-- note --><div class="ad">Buy</div>
    <article><h1>Title &amp; more</h1><p><b>One   <i>t</i>wo&nbsp;three<br><p>Next
    line</p><ul><li>a</li><li>b</li></ul><div class="comments"><p>First!</p></div><form>Name <input></form></article>
    <div>Elsewhere</div><footer>&copy; us</footer>"""
    odd = ["", None, "plain text", "<p>cut <b>off", "</div></p>stray<br>end", "<div>" * 300 + "deep"]
    got = extract(spark, [("http://a.example/1", page), *((None, h) for h in odd)])
    assert got == {
        0: "Title & more\nOne two three\nNext line\na\nb", 1: "", 2: "", 3: "plain text", 4: "cut off", 5: "stray end", 6: "deep"}


def test_boxes_that_recur_on_a_site_are_deleted(spark):
    def page(n, extra="<div><p>Read our other stories</p></div>"):
        return f"<body><div><p>Story {n} is long enough to be the story of this page</p><p>Shared line</p></div>{extra}<p>Day {n}</p></body>"

    pages = [("http://site.example/%d" % n, page(n)) for n in range(5)] + [("http://other.example/1", page(7))]
    got = extract(spark, pages + [("http://copies.example/%d" % n, page(1)) for n in range(6)])
    assert got[0] == "Story 0 is long enough to be the story of this page\nShared line\nDay 0"
    assert "other stories" in got[5]
    assert all(got[k] == "Story 1 is long enough to be the story of this page\nShared line\nRead our other stories\nDay 1" for k in range(6, 12))


def test_copied_article_between_changing_frames_stays(spark):
    story = "<div><p>The same long story, served many times by this site</p></div>"
    pages = [("http://s.example/%d" % n, f"<body>{story}<p>{n}</p></body>") for n in range(8)]
    assert all("same long story" in t for t in extract(spark, pages).values())


def test_names_of_wrappers_do_not_hide_the_article(spark):
    names = ["has-sidebar", "no-sidebar", "with-header", "social-science", "widget", "page header"]
    pages = [(None, f'<body><div class="{n}"><article><p>Story {n}</p></article></div><div class="site-footer">Us</div></body>') for n in names]
    pages += [(None, '<form id="all"><div class="share"><p>A long story without any marks</p></div></form><div class="cookie-banner">Accept</div>')]
    assert extract(spark, pages) == {k: f"Story {n}" for k, n in enumerate(names)} | {len(names): "A long story without any marks"}


def test_only_boxes_on_a_share_of_the_site_are_its_template(spark):
    quote, menu = "<div><p>A famous quote</p></div>", "<ul><li>Home</li><li>Shop</li></ul><table><tr><td>Open daily</td></tr></table><p>Call us</p>"
    pages = [("http://big.example/%d" % n, f"<body><div><p>Story {n} is long enough to be the story of its page, with all that belongs to it</p>{quote if n < 3 else ''}</div>{menu}</body>") for n in range(60)]
    got = extract(spark, pages)
    assert all(("A famous quote" in got[n]) == (n < 3) for n in range(60))
    assert not any(w in t for t in got.values() for w in ("Home", "Open daily", "Call us"))


def test_no_pages(spark):
    docs = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.main_text(docs).count() == 0


@pytest.mark.parametrize("page", ["<div>x" * 100_000, "<div>" * 50_000 + "</p>" * 50_000, "<!--" * 100_000, "<a b=" * 60_000, '<a b="' * 60_001 + ">", "<script>" * 60_000])
def test_hostile_pages_are_read_in_linear_time(page):
    start = time.process_time()
    blocks, _ = html_text.parse("<p>kept</p>" + page)
    assert time.process_time() - start < 30 and blocks[0]["text"] == "kept"


def test_comments_and_unfinished_tags():
    text = lambda html: [b["text"] for b in html_text.parse(html)[0]]
    assert text("<p>a<!-- <p>no</p> -->b</p><script>'<!--'</script><p>c &lt; d</p> 1 < 2 &amp; 3 <a href=") == ["ab", "c < d", "1 < 2 & 3"]
    assert text("<p>a</p><!-- never closed <p>b</p>") == ["a"]
    assert text("<div>" * 300 + "deep") == ["deep"]
