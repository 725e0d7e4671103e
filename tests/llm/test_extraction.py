"""Main text of small pages built here, alone and by the vote of their host."""

from __future__ import annotations

from lapidary.llm import extraction

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="with-sidebar">
<header>Site</header><nav><ul><li><a href="/a>b">Menu</a></ul></nav><!-- <p>no</p> --><div class="ad box">Buy</div>
<article id=post-7><header><h1>One &amp; only&nbsp;title</h1></header><p>A <b>bold<br>line.<p>Next
  &lt;b&gt; para<i>graph</i> 3 < 4<div class="share-tools">Share</div><ul><li>x<li>y</ul><form>Mail</form></article>
<section id="comments"><p>First!</p></section><div class="cookieNotice">We use cookies</div><footer>&copy;</footer></body>"""


def test_article_without_its_surroundings():
    assert extraction.main_text(PAGE) == "One & only title\nA bold line.\nNext <b> paragraph 3 < 4\nx\ny"


def test_wrappers_named_like_surroundings_are_shown():
    story = "<h1>Head</h1><p>" + "Prose of the story. " * 9 + "</p>"
    wanted = "Head\n" + ("Prose of the story. " * 9).strip()
    aside = '<div class="sidebar"><p>Other things</p></div><div id="comments"><div class="comment"><p>First!</p></div></div>'
    for start, end in (('<div class="content-sidebar-wrap">', "</div>"), ('<form id="aspnetForm"><div class="no-sidebar">', "</div></form>")):
        assert extraction.main_text(f"<body>{start}<article>{story}</article>{aside}{end}</body>") == wanted
        assert extraction.main_text(f"<body>{start}<div>{story}</div>{aside}{end}</body>") == wanted
        assert extraction.main_text(f"<body><p>{'Plain text. ' * 20}</p>{start}<article>{story}</article>{aside}{end}</body>") == wanted
    teaser = '<div class="related"><article>Read this too</article></div>'
    assert extraction.main_text(f"<body><div>{story}</div>{teaser}</body>") == wanted


def test_headline_in_a_header_of_the_article():
    for tag in ("header", "div"):
        assert extraction.main_text(f'<article><{tag} class="entry-header"><h1>Head</h1></{tag}><p>Prose.</p></article>') == "Head\nProse."


def test_headlines_outside_an_article_element():
    prose = "Prose of the story. " * 9
    for start, end in (
        ("<main><header><h1>Head</h1></header>", "</main>"),
        ('<main><div class="post-header"><h1>Head</h1></div>', "</main>"),
        ('<div class="story"><h2 class="section-header">Head</h2>', "</div>"),
        ('<div class="story"><div class="story-header"><h2>Head</h2></div>', "</div>"),
        ('<div class="story"><header><h2>Head</h2></header>', "</div>"),
    ):
        page = f'<body><header><h1>Site</h1></header><div class="header"><h1>Site</h1></div>{start}<p>{prose}</p>{end}<div class="comments"><p>First!</p></div></body>'
        assert extraction.main_text(page) == f"Head\n{prose.strip()}", start


def test_class_words_that_belong_to_the_article():
    inner = '<p class="market-share">a</p><div class="search-method">b</div><h2 id="related-work">c</h2><h2 id="discussion">d</h2>'
    around = '<div class="share-tools">x</div><p class="advert">x</p><div id="related-posts"><p>x</p></div><nav>x</nav><section id="comments"><h2>x</h2><p>x</p></section>'
    assert extraction.main_text(f"<article>{inner}{around}</article>") == "a\nb\nc\nd"


def test_articles_in_several_parts():
    first, second = "First part. " * 20, "Second part. " * 9
    rest = '<article class="comment">' + "I disagree. " * 15 + "</article><article>Read this too</article>"
    assert extraction.main_text(f"<main><article>{first}</article><article>{second}</article>{rest}</main>") == f"{first.strip()}\n{second.strip()}"


def test_odd_pages():
    assert extraction.main_text("") == "" and extraction.main_text("<p") == "" and extraction.main_text("<script>x") == ""
    assert extraction.main_text("just text") == "just text"
    assert extraction.main_text("<div><div><p>a</p><p>b</div></div></div></p>c") == "a\nb\nc"
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    assert extraction.main_text(deep) == "x"
    long_text = "word " * 200_000
    assert extraction.main_text(f"<article><p>{long_text}</article>") == long_text.strip()


def test_paths_of_another_template_do_not_replace_the_article():
    story = "Prose of the story. " * 9
    page = f"<html><body><div>3 May</div><article><p>{story}</article></body></html>"
    assert extraction.main_text(page, ["//html/body/div"]) == story.strip()
    assert extraction.main_text(page, ["//html/body/div", "//html/body/article"]) == story.strip()
    plain = f"<html><body><div>3 May</div><section><p>{story}</section></body></html>"
    assert story.strip() in extraction.main_text(plain, ["//html/body/div"])
    teaser = f'<html><body><article>Read this too</article><div class="story"><p>{story}</div></body></html>'
    assert extraction.main_text(teaser, ["//html/body/div.story"]) == story.strip()


def test_host_votes_guide_a_misleading_page(spark):
    usual = '<body><div class="story-{}"><h1>Head</h1><p>Some prose of page {}.</p></div><div class="ad">x</div></body>'
    odd = '<body><div class="story-9"><p>Short.</p></div><div class="box"><p>{}</p></div></body>'.format("Long text that only this page has. " * 9)
    rows = [(i, f"https://Host.example/{i}", usual.format(i, i), "x") for i in range(9)]
    rows += [(9, "http://u@host.example:80/9", odd, None), (10, None, usual.format(1, 1), ""), (11, "http://host.example/", None, ""), (None, "x", "", ""), rows[0]]
    out = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert out.columns == ["page_id", "url", "text"] and out.count() == len(rows)
    texts = {r.page_id: r.text for r in out.collect()}
    assert texts[9] == "Short." and texts[0] == "Head\nSome prose of page 0." and texts[10] == "Head\nSome prose of page 1."
    assert texts[11] == "" and texts[None] == ""
    assert extraction.extract_text(out.limit(0).selectExpr("page_id", "url", "text html")).count() == 0
