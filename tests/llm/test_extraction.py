"""Main text extraction on small made-up pages."""

from __future__ import annotations

from grantflow.llm.extraction import extract_main_text, main_text

LONG = "A sentence of the report that is long enough to count as running text. " * 3


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">{LONG}</div>
    <article><header><h1>Title &amp; more</h1></header><p>{LONG}<p>Short.</p><!-- note --><p>One<br>two\n  <b>th</b>ree &#233;</p>
    <div id="userComments"><p>{LONG}</p></div><ul><li>First</li><li>Second</li></ul><form>{LONG}</form></article>
    <aside><p>{LONG}</p></aside><div class="AdSlot">{LONG}</div><footer>{LONG}</footer></body></html>"""
    text = LONG.strip()
    assert main_text(page) == "\n\n".join(["Title & more", text, "Short.", "One two three é", "First", "Second"])


def test_plain_layout_is_clustered_by_density():
    links = "".join(f'<div><a href="/{i}">Go {i}</a> <a href="#">x</a></div>' for i in range(12))
    page = f"<body>{links}<h2>Heading</h2><p>{LONG}</p><p>Tiny.</p><p>{LONG}</p><p>{LONG}</p>{links}</body>"
    text = main_text(page)
    assert text.startswith(f"Heading\n\n{LONG.strip()}\n\nTiny.") and text.endswith(LONG.strip()) and "Go 1" not in text


def test_parts_of_articles_stay_whatever_their_names():
    text = LONG.strip()
    page = f"""<body><div class="related"><p>{LONG}</p></div><article><div class="post-header"><h1>Title</h1></div><p>{LONG}</p>
    <section id="related-work"><h2>Related work</h2><p>{LONG}</p></section><p>Before <script>var a = 1;</script>after.</p>
    <ul class="related"><li><a href="/a">Another story</a></li><li><a href="/b">One more</a></li></ul></article>
    <article><p>A much shorter one.</p></article><article class="comment"><p>{LONG}</p></article></body>"""
    assert main_text(page) == "\n\n".join(["Title", text, "Related work", text, "Before after.", "A much shorter one."])


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<article>"), (4, "u", "just text"), (5, "u", "<article><p>" + "x " * 60_000),
            (5, "u", "<p>a</p>"), (None, None, "<nav>only a menu</nav>"), (6, "u", "<p>a < b & c &lt;</p></div></div>")]
    got = extract_main_text(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")).collect()
    assert sorted((r["page_id"] or 0, r["n_chars"]) for r in got) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 9), (5, 1), (5, 119_999), (6, 11)]
