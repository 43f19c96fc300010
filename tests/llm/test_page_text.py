from trendlake.llm.page_text import deduce_templates, extract_main_text, main_text

# Made-up pages.
SHELL = """<!DOCTYPE html><html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body>
<div class="top header">Site</div><div class="menu-{n}"><a href="/">Home</a></div>
<div class="story">{body}</div><div class="sidebar">Other news of the day</div><footer>&copy; us</footer></body></html>"""


def page(body, n=1):
    return SHELL.replace("{n}", str(n)).replace("{body}", body)


def test_slot_of_a_host_without_article_elements(spark):
    texts = [f"<h2>Title {n}</h2>" + f"<p>Some  running\n text &amp; more {n}</p>" * (n % 4 + 1) for n in range(12)]
    rows = [(n, f"https://a.example/{n}", page(t, n)) for n, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    slots = deduce_templates(pages.selectExpr("'a' AS host", "page_id AS page", "html")).collect()
    assert [s.slot for s in slots] == ["/html/body/div.story"]
    got = {x.page_id: x.text for x in extract_main_text(pages).collect()}
    assert got == {n: "\n".join([f"Title {n}", *[f"Some running text & more {n}"] * (n % 4 + 1)]) for n in range(12)}


def test_parts_around_and_inside_an_article():
    html = """<body><nav>Menu</nav><div class="cookie-notice">We use cookies</div><article><header><h1>A &lt;b&gt; title</h1></header>
    <p>One<br>two <b>three</b> 1 < 2<p>four<!-- no --><form>Sign up <input></form><div class="ad">Buy</div><style>p{}</style>
    <ul><li>five</li><li>six</li></ul><section id="comments"><p>First!</p></section></article><aside>More</aside><footer>End</footer>"""
    assert main_text(html, None) == "A <b> title\nOne two three 1 < 2\nfour\nfive\nsix"
    assert main_text(html, "/html/body/div.story") == main_text(html, None)


def test_odd_pages(spark):
    long = "<p>" + "word " * 100_000 + "</p>"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no address", "just text"),
        (4, "http://b.example", "<article><p>cut off <a href='x"),
        (5, "http://b.example/", f"<article>{long}</article>"),
        (5, "http://b.example/", f"<article>{long}</article>"),
        (6, "http://c.example/", '<p class="unclosed>text</p> <p>more</p>'),
    ]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {x.page_id: x.text for x in found.collect()}
    assert found.count() == 7
    assert got[1] == got[2] == "" and got[3] == "just text" and got[4] == "cut off" and got[5] == ("word " * 100_000).strip()
    assert "more" in got[6]
    assert extract_main_text(found.limit(0).selectExpr("page_id", "url", "text AS html")).count() == 0


def test_articles_in_sections_named_like_other_parts(spark):
    article = "<article><h1>Title</h1><p>Some running text.</p></article>"
    for opening, closing in (('<div class="page has-sidebar">', "</div>"), ("<form>", "</form>"), ('<div id="nav-open"><div class="header-fixed">', "</div></div>")):
        assert main_text(f"<body>{opening}{article}<aside>More</aside>{closing}<footer>End</footer>", None) == "Title\nSome running text."
        plain = f'<body>{opening}<div class="text"><p>Some running text.</p></div><div class="sidebar">More</div>{closing}'
        assert main_text(plain, None) == "Some running text."
    comments = f'<body>{article}<div id="comments"><article><p>{"A long comment. " * 20}</p></article></div>'
    assert main_text(comments.replace("<article><p>", "<div><p>"), None) == "Title\nSome running text."
    rows = [(n, f"https://a.example/{n}", f'<form class="with-menu">{page(f"<p>Some running text {n}</p>", n)}</form>') for n in range(5)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {x.page_id: x.text for x in found} == {n: f"Some running text {n}" for n in range(5)}


def test_template_texts_among_the_paragraphs(spark):
    notice, offer = "<p>Read this in our app.</p>", "<div class='box'>Now at half price</div>"
    parts = lambda n: "".join(f"<section><h2>Part</h2><p>Text {n} {i} of the article itself</p></section>" for i in range(n % 3 + 1))
    rows = [(n, f"https://a.example/{n}", page(f"<p>Article {n}</p>{notice}{parts(n)}{offer}{notice}", n)) for n in range(8)]
    # Copies of one article share all of their text, which isn't a template's.
    rows += [(n, f"https://b.example/{n}", page(f"<p>The only article</p>{notice}")) for n in range(10, 15)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    want = {n: "\n".join([f"Article {n}", *(f"Part\nText {n} {i} of the article itself" for i in range(n % 3 + 1))]) for n in range(8)}
    assert {x.page_id: x.text for x in found} == want | {n: "The only article\nRead this in our app." for n in range(10, 15)}


def test_headings_that_all_pages_share(spark):
    """Headings and labels stay with the text that they introduce; those of a box that all pages share go with it."""
    recipe = "<h1>Dish {n}</h1><h2>Ingredients</h2><ul><li>{n} eggs</li></ul><p>Method:</p><p>Cook for {n} minutes.</p><h3>Our app</h3><p>Get it now.</p>"
    rows = [(n, f"https://a.example/{n}", page(recipe.replace("{n}", str(n)), n)) for n in range(6)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {x.page_id: x.text for x in found} == {n: f"Dish {n}\nIngredients\n{n} eggs\nMethod:\nCook for {n} minutes." for n in range(6)}


def test_closed_elements_and_section_names():
    assert main_text("<p>one</p><svg viewBox='0 0 1 1'/><p>two</p><svg><text>no</text></svg><script src='x'/><p>three</p>", None) == "one\ntwo\nthree"
    paper = """<article><p>We count words.</p><section class="related-work"><p>Others count letters, see <a href="#1">1</a>.</p></section>
    <div class="related"><a href="/1">Five more papers</a></div><div class="comments"><p>First!</p></div></article>"""
    assert main_text(paper, None) == "We count words.\nOthers count letters, see 1."
    plain = paper.replace("article>", "div>").replace("<div><p>We", "<div class='text'><p>We")
    assert main_text(f"<body>{plain}</body>", "/body/div.text") == "We count words.\nOthers count letters, see 1."


def test_deeply_nested_sections():
    import tracemalloc

    tracemalloc.start()
    assert main_text("<div>" * 100_000 + "deep" + "</section>" * 100_000 + "<p>deeper" + "</div>" * 100_000 + "<p>out", None) == "deep\ndeeper\nout"
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
