import re
import time
from html import unescape

from courtline.llm.html import extract, main_text, page_texts

PROSE = "Long ago, in a town by the sea, people built boats, sold fish, and told each other stories about the storms of the year before."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
    <div id="wrap" class="with-sidebar"><script>var t = "<p>no</p>";</script>
    <article><h1>Boats &amp; fish</h1><p>{PROSE}<p>Second,   with <b>bo</b>ld<br>text &lt;b&gt; &eacute;.</p><ul><li>one</li><li>two</li></ul>
    <div class="share-buttons">Share this</div><!-- <p>hidden</p> --><form><input><p>Sign up</p></form></article>
    <aside><p>{PROSE}</p></aside><section id="comments"><p>{PROSE} {PROSE} {PROSE}</p></section></div>
    <div class="cookie-notice"><p>We use cookies, {PROSE}</p></div><footer><p>Contact, {PROSE}</p></footer></body></html>"""
    assert main_text(page) == f"Boats & fish\n{PROSE}\nSecond, with bold text <b> é.\none\ntwo"


def test_best_container_without_an_article_element():
    links = "".join(f'<li><a href="/{i}">Some linked headline, number {i}, of the day</a></li>' for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><div><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p><p>End.</p></div></div><div>© us</div></body>"
    assert main_text(page) == f"Title\n{PROSE}\n{PROSE}\nEnd."


def test_labels_do_not_throw_out_the_article():
    body = f"<h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p>"
    text = f"Title\n{PROSE}\n{PROSE}"
    assert main_text(f'<div class="content with-sidebar">{body}</div><div class="sidebar"><p>Ad</p></div>') == text
    assert main_text(f'<body><form id="page"><div>{body}</div></form></body>') == text
    assert main_text(f'<article>{body}<h2 id="related-work">Related work</h2><section id="search"><p>Short.</p></section></article>') == f"{text}\nRelated work\nShort."
    assert main_text(f'<article>{body}<div id="social-impact"><p>{PROSE} {PROSE}</p></div></article>') == f"{text}\n{PROSE} {PROSE}"


def test_short_section_next_to_a_long_one():
    page = f"<body><div><section><h2>One</h2><p>{PROSE}</p><p>{PROSE}</p></section><section><h2>Two</h2><p>A short end.</p></section></div></body>"
    assert main_text(page) == f"One\n{PROSE}\n{PROSE}\nTwo\nA short end."


def test_teaser_in_an_article_element():
    body, text = f"<h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p>", f"Title\n{PROSE}\n{PROSE}"
    teaser = "<article><h3>Also read</h3><p>Ten boats, all of them blue.</p></article>"
    for side in (f'<div class="sidebar">{teaser}</div>', f"<aside>{teaser}</aside>", f'<div class="sidebar">{teaser * 3}</div>'):
        assert main_text(f"<body><div>{body}</div>{side}</body>") == text
        assert main_text(f"<body>{side}<article>{body}</article></body>") == text


def test_comments_in_article_elements():
    body, text = f"<h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p>", f"Title\n{PROSE}\n{PROSE}"
    comment = f'<article id="div-comment-1" class="comment-body"><p>{PROSE}</p></article>'
    for around in ("article", "div"):
        article = f'<{around} class="post comments-open">{body}</{around}>'
        assert main_text(f'<body>{article}<section id="comments"><ol>{f"<li>{comment}</li>" * 9}</ol></section></body>') == text
        assert main_text(f"<body><div>{article}{comment * 9}</div></body>") == text


def test_each_paragraph_in_its_own_containers():
    for open_, close in (("<div>", "</div>"), ("<div><div>", "</div></div>"), ("<section><div><div>", "</div></div></section>")):
        body = "".join(f"{open_}<p>{i} {PROSE}</p>{close}" for i in range(4))
        page = f'<body><div><ul><li><a href="/">Home of the boats</a></li></ul></div><div id="content">{body}</div><div>© us</div></body>'
        assert main_text(page) == "\n".join(f"{i} {PROSE}" for i in range(4))


def test_long_broken_pages_take_linear_time():
    n = 100_000
    for page in ('<a href="x ' * n, '<a href="x>' * n + '"', "<a" * n, "<h1>" * n, "<b>" * n + "<hr>x" * n, "<b><div>" + "<i>" * n + "</b>" * n, "</script" * n, "<!--" * n):
        start = time.process_time()
        main_text(page)
        assert time.process_time() - start < 5, page[:20]
    assert main_text(f'<p class="x>One</p><p>{PROSE}</p>').endswith(PROSE)


def test_broken_and_empty_pages():
    assert main_text("") == main_text("<html><body></body></html>") == main_text("<script>x") == ""
    assert main_text("just text, no tags") == "just text, no tags"
    assert main_text(f"<p>{PROSE}") == PROSE
    assert main_text("<div>" * 20_000 + f"<p>{PROSE}</p>") == PROSE
    assert main_text("a < b <1> <") == "a < b <1> <"


def test_rows(spark):
    df = spark.createDataFrame([(1, None, None, "old"), (1, "u", "<p>x</p>", "old"), (None, "u", "", None)], "page_id long, url string, html string, text string")
    assert sorted((r.text for r in extract(df).collect())) == ["", "", "x"]
    assert extract(df.limit(0)).count() == 0


def test_articles_of_pages(spark, medium):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{medium}/pages.parquet").collect()}
    tag = re.compile(r"<[^>]*>")
    for r in page_texts(spark, medium).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id] or "", re.DOTALL)
        letters = lambda s: re.findall(r"\w+", s)
        assert r.n_chars == len(r.text)
        if article:
            assert letters(r.text) == letters(unescape(tag.sub(" ", article[1])))
