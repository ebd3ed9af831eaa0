"""Main text of pages made up for the test."""

import time

from quotewatch.llm.site_tree import Page, main_text


def test_blocks():
    html = """<html><head><title>no</title><style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>no</p> -->
    <header>Site</header><nav><ul><li><a href="/a>b">menu</a><li>two</ul></nav><div class="cookieNotice">no</div>
    <article><header><h1>Title &amp;  more</h1></header><p>One<b>two</b><br>three &lt;x&gt;<p>four\n\tfive
    <span class="ad">no</span>six</p><form><p>no</form><div id="comments"><p>no</div>a < b</article><footer>no"""
    assert Page(html).text() == "Title & more Onetwo three <x> four five six a < b"
    assert Page(None).text() == Page("").text() == Page("<p").text() == ""
    assert Page("plain &amp text").text() == "plain & text"


def test_wrappers_named_after_what_they_hold_stay():
    side = '<div class="sidebar"><p>menu</div>'
    for page in (
        '<div class="content with-sidebar">{0}<article><p>the text</article></div>',
        '<div class="site no-header">{0}<main><p>the text</main></div>',
        '<article class="post category-social"><p>the text</article>{0}',
        '<div class="content with-sidebar"><p>the text</div>{0}',
        '<form id="search-form">{0}<article><p>the text</article></form>',
    ):
        assert Page("<body>" + page.format(side)).text() == "the text"


def test_only_real_attributes_hide_or_name_an_element():
    for page in (
        '<article data-title="Ten hidden beaches"><p title="a hidden gem">the text</article>',
        '<article><h2 id="search">the</h2><section id="navigation"><p>text</section></article>',
        '<article><p data-id="menu" data-role="navigation">the text</article>',
        '<article><p>the text<p hidden>no<p style="color:red; display: none">no<p aria-hidden="true">no</article>',
    ):
        assert Page(page).text() == "the text"


def test_reader_comments_go_however_long_they_are():
    comment = "<article><p>" + "a long reply " * 50 + "</article>"
    for name in ('class="comments-area"', 'id="comments"', 'class="commentList"', 'id="disqus_thread"'):
        assert Page(f"<main><article><p>the post</article><div {name}>{comment * 9}</div></main>").text() == "the post"
        assert Page(f"<div><p>the post</div><section {name}>{comment}</section>").text() == "the post"
    assert Page('<body class="comments-open"><article class="comments-closed"><p>the post</article>').text() == "the post"


def test_nested_elements_take_time_in_proportion():
    start = time.process_time()
    assert Page("<div>" * 20_000 + "text" + "</p></div>" * 20_000).text() == "text"
    Page("<div>" * 20_000 + "text").features()
    assert time.process_time() - start < 5


def test_every_word_of_a_path_counts():
    words = [f"{'x' * (i % 4)}word{i}" for i in range(100)]
    seen = {str(Page(f"<p>{' '.join([*words[:i], 'other', *words[i + 1 :]])}").features()) for i in range(100)}
    assert len(seen) == 100


def test_notice_with_a_changing_number_goes(spark):
    page = "<body><div><p>You are reading the archive of our site, page {0}</p></div><section><p>text {0} of its own {1}</p></section></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i, f"word{i} other{i} more{i} and{i}")) for i in range(60)]
    found = main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert all(r.text.startswith("text ") for r in found)


def test_notice_of_a_small_section_goes(spark):
    page = '<body><div class="s{0}"><p class="x">Same for the section</p></div><section><p>text {1}</p></section></body>'
    rows = [(i, f"https://a.example/{i}", page.format("abcdefghijklmnopqrstuvwxyz"[i % 25], i)) for i in range(150)]
    found = main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.text for r in found} == {f"text {i}" for i in range(150)}


def test_branches_that_never_change_go(spark):
    page = "<body><div><p>Welcome to our site</p></div><section><p>text {0}</p><p>more {0}</p></section></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(20)]
    rows += [(100 + i, f"https://same.example/{i}", page.format("same")) for i in range(20)]
    rows += [(200, None, page.format("x")), (201, "no host", None), (None, "https://a.example/", ""), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' AS host", "'x' AS paths", "'x' AS text")
    found = main_text(pages).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[3] == "text 3 more 3" and texts[105] == "Welcome to our site text same more same"
    assert texts[201] == texts[None] == "" and texts[200] == "Welcome to our site text x more x"
    assert main_text(pages.filter("false")).count() == 0


def test_pages_of_the_tables(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for r in main_text(pages).collect():
        article = html[r.page_id].partition("<article>")[2].partition("</article>")[0]
        assert r.text == Page(article).text() != ""
