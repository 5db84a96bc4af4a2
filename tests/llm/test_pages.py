import time

from claimflow.llm.pages import Page, main_texts

ARTICLE = "<p>One  two<br>three &eacute;&amp; <a href=x>link</a></p><ul><li>a<li>b</ul><p>The last paragraph of the text is <b>here</b>."


def page(body: str) -> str:
    return (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="no-sidebar">'
        '<div id="cookie-notice">We use cookies on all of these many pages</div><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>'
        f'<div class="wrap"><div class="post-12">{body}<div class="ad-slot">Buy this now</div><form><input>Search</form></div>'
        '<div class="sidebar">Side side side</div><section id="comments"><p>I like it very much indeed, said a reader.</p></section></div>'
        "<footer>&copy; Site</footer></body></html>"
    )


def test_article_without_what_surrounds_it(spark):
    teaser = '<div class="post-3">Short.</div><div class="teasers"><p>' + "Another story that is much longer than this one. " * 4 + "</p></div>"
    rows = [(i, f"http://a.example.com/{i}", page(ARTICLE)) for i in range(5)]
    # On this page alone, the teasers would win; the other pages of the host say where articles stand.
    rows += [(5, "http://a.example.com/5", f'<html><body class="no-sidebar"><div class="wrap">{teaser}</div></body></html>')]
    rows += [(6, None, None), (7, "", ""), (8, "x", "plain &lt; text"), (9, "http://b.example.com", "<p>cut o"), (9, "http://b.example.com", "<p>cut o")]
    rows += [(10, "http://c.example.com", "<article><p>" + "word " * 200_000 + "</p></article>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' host", "1 path", "2 chars")
    got = {r.page_id: r.text for r in main_texts(spark, table).collect()}
    want = "One two three é& link\na\nb\nThe last paragraph of the text is here."
    assert all(got[i] == want for i in range(5))
    assert got[5] == "Short."
    assert [got[i] for i in (6, 7, 8, 9)] == ["", "", "plain < text", "cut o"]
    assert got[10] == " ".join(["word"] * 200_000)
    assert main_texts(spark, table).count() == len(rows)
    assert main_texts(spark, table.limit(0)).count() == 0


def test_container_keeps_title_and_lead():
    html = "<body><nav>Menu</nav><div class=post><h1>Title</h1><div class=lead>" + "Lead. " * 30 + "</div><div class=body>" + "Body. " * 70 + "</div></div></body>"
    assert Page(html).text(None).split("\n") == ["Title", " ".join(["Lead."] * 30), " ".join(["Body."] * 70)]
    quoted = "<div class=post><p>Before.</p><blockquote>" + "Quote. " * 90 + "</blockquote><p>After.</p></div>"
    assert Page(quoted).text(None).startswith("Before.\n") and Page(quoted).text(None).endswith("\nAfter.")


def test_layout_wrappers_with_marked_names_are_kept():
    side = "<div class=sidebar>Side side.</div><div id=comments>" + "I like it. " * 50 + "</div>"
    for body in ("<article><p>The text of it.</p></article>", "<p>" + "The text. " * 200 + "</p>"):
        got = Page(f'<body><div class="content has-sidebar">{body}{side}</div></body>').text(None)
        assert got.startswith("The text") and "Side" not in got and "like" not in got


def test_advert_longer_than_the_article_is_left_out():
    html = "<body><div class=ad>" + "Buy this now. " * 9 + "</div><article><h1>Short</h1><p>News.</p></article></body>"
    assert Page(html).text(None) == "Short\nNews."


def test_form_around_the_whole_page_is_no_form():
    body = "<div class=menu><a href=/>Home</a></div><div class=post><h1>Title</h1><p>The text of this story is here.</p><p>More of it.</p></div>"
    login = "<form><p><label>Name</label><input></p><p><label>Word</label><input></p><button>Go</button></form>"
    assert Page(f"<body><form action=x>{body}</form></body>").text(None) == "Title\nThe text of this story is here.\nMore of it."
    assert Page(f"<body><form action=x><article><p>Short.</p></article>{login}</form></body>").text(None) == "Short."
    assert Page(f"<body>{login}</body>").text(None) == ""


def test_header_of_an_article_belongs_to_it():
    head = '<header class="entry-header"><nav>Up</nav><h1>Title</h1></header>'
    for head in (head, '<div class="article-header"><h1>Title</h1></div>'):
        assert Page(f"<body><header><h1>Site</h1></header><article>{head}<p>Text.</p><footer>By me</footer></article></body>").text(None) == "Title\nText."


def test_marked_words_that_are_the_topic():
    kept = '<p class="share-price">The price rose to <span class="share-price">12</span> on Monday.</p><p class="social">Social work is hard.</p>'
    left = '<p class="share">Share this</p><div class="social">Follow us.</div><p class="advert">Buy this.</p><p class="related">See <a href=x>another story</a>.</p>'
    got = Page(f"<body><article><p>Start.</p>{kept}{left}</article></body>").text(None)
    assert got == "Start.\nThe price rose to 12 on Monday.\nSocial work is hard."


def test_deeply_nested_page():
    began = time.process_time()
    page = Page("<body>" + "<div class=x>" * 100_000 + "<p>The text.</p>")
    assert page.text(page.container().path) == "The text."
    assert time.process_time() - began < 10
