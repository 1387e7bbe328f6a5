from hiremart.llm.templates import extract_pages, extract_text

# Made-up pages: the same article in several layouts.
ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n  words<br>go on<p>5 < 6 &eacute;</p><ul><li>one<li>two</ul>"
TEXT = "Title & more\nFirst bold words go on\n5 < 6 é\none\ntwo"
SIDES = [
    "<header>Site name</header>", "<nav><ul><li><a href='/'>Home</a></li></ul></nav>", "<aside>Side</aside>",
    "<div class='cookie-notice'>We use cookies</div>", '<div id="ad-12">Buy now</div>', "<form><label>Mail</label><input></form>",
    "<section class=comments><p>First!</p></section>", "<footer>&copy; 2024</footer>", "<!-- <p>hidden</p> -->",
]
HEAD = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='</p><p>x';</script></head><body>"


def test_layouts(spark):
    side = "".join(SIDES)
    layouts = {
        "a.example": HEAD + side + f"<article>{ARTICLE}<div class='share'>Share</div></article>" + side,
        "b.example": HEAD + side + f"<div class='page'><div id='content'>{ARTICLE}</div>{side}</div></body></html>",
        "c.example": HEAD + f"<main>{ARTICLE}{side}</main>",
    }
    rows = [(i, f"http://{h}/{i}", p.replace("Title", f"Title {i}"), "x") for h, p in layouts.items() for i in range(6)]
    rows += [(90, None, None, "x"), (91, "http://a.example/", "", "x"), (None, "nonsense", "plain text", "x"), (92, "http://a.example/", "<p>other", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = extract_pages(df).collect()
    assert len(got) == len(rows)
    odd = {90: "", 91: "", None: "plain text", 92: "other"}
    for r in got:
        assert r.text == odd.get(r.page_id, TEXT.replace("Title", f"Title {r.page_id}")), (r.page_id, r.url)


def _texts(spark, layouts, n=6):
    """Texts of ``n`` pages for each layout and of a lone page, with # replaced by the page's number."""
    rows = [(i, f"http://{k}.example/{i}", p.replace("#", str(i) * 3)) for k, p in enumerate(layouts) for i in range(1, n + 1)]
    rows += [(i, f"http://lone{k}.example/", p.replace("#", "777")) for k, p in enumerate(layouts) for i in [7]]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [{r.text.replace(str(r.page_id) * 3, "#") for r in got if r.url.startswith((f"http://{k}.", f"http://lone{k}."))} for k in range(len(layouts))]


def test_wrappers_that_look_like_side_elements(spark):
    side, article = "".join(SIDES), ARTICLE.replace("Title", "Title #")
    layouts = [
        HEAD + f"<form id=aspnetForm>{side}<article>{article}</article>{side}</form>",
        HEAD + f"<form id=aspnetForm>{side}<div id=text>{article}</div>{side}</form>",
        HEAD + f"{side}<div class='content has-sidebar'><article>{article}</article>{side}</div>",
        HEAD + f"<main><div class='content has-sidebar'>{article}{side}</div></main>",
        HEAD + f"<form><div class='content has-sidebar comments-open'>{article}</div></form>{side}",
    ]
    assert _texts(spark, layouts) == [{TEXT.replace("Title", "Title #")}] * len(layouts)


def test_side_elements_that_outgrow_the_article(spark):
    comments = "<section class=comments>" + "<article><p>Reader # likes it</article>" * 8 + "</section>"
    layouts = [
        HEAD + f"<main><div>{ARTICLE}</div>{comments}</main>",
        HEAD + f"<div>{ARTICLE}</div>{comments}",
        HEAD + "<article></article><div class=ad>Buy # now</div><footer>Site</footer>",
        HEAD + "<nav>Home</nav><footer>Site</footer>",
    ]
    assert _texts(spark, layouts) == [{TEXT}, {TEXT}, {""}, {""}]


def test_text_in_several_elements_is_whole(spark):
    side, intro, story = "".join(SIDES), "Intro # of the story", "The story # itself is longer than its intro"
    top, end = "<div class=top>The name of the site</div>", "<div class=end>All rights reserved</div>"
    layouts = [
        HEAD + f"{side}<div class=page><div class=intro>{intro}</div><div class=story>{story}</div></div>{side}",
        HEAD + f"<main><article class=intro>{intro}</article><article class=story>{story}</article></main>{side}",
        HEAD + f"<div class=page><article class=intro>{intro}</article><article class=story>{story}</article></div>{side}",
    ]
    assert _texts(spark, layouts) == [{f"{intro}\n{story}"}] * len(layouts)
    pages = [f"{top}<div class=page><div class=a>{intro} {i}</div><div class=b>{story * (i % 3)}</div></div>{end}" for i in range(6)]
    df = spark.createDataFrame([(i, "http://a.example/", HEAD + p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    for r in extract_pages(df).collect():
        assert r.text == "\n".join(filter(None, [f"{intro} {r.page_id}", story * (r.page_id % 3)]))


def test_template_decides_about_boxes(spark):
    # Made-up pages: names that only contain a side word, a headline in the header of main, and a box named like nothing known.
    offer = "<div class='stay-close'><p>Our weekly letter<p>Write to us</div>"
    parts = "<section id='search-algorithms'><p>Search # ends</section><div class='share-price'>Price #</div>"
    layouts = [
        HEAD + f"<main><header>Site name</header><header><h1>Title #</h1></header><p>Same<p>Text #{parts}</main>",
        HEAD + f"<nav>Home</nav><article><h1>Title #</h1><p>Same<p>Text #{parts}</article><footer>Site</footer>",
    ]
    text = "Title #\nSame\nText #\nSearch # ends\nPrice #"
    assert _texts(spark, layouts) == [{text}] * 2
    boxed = [p.replace("<p>Same", offer + "<p>Same") for p in layouts]
    rows = [(i, f"http://{k}.example/{i}", p.replace("#", str(i) * 3)) for k, p in enumerate(boxed) for i in range(1, 7)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text.replace(str(r.page_id) * 3, "#") for r in got} == {text}


def test_single_page_is_its_own_template():
    assert extract_text(HEAD + "".join(SIDES) + f"<article>{ARTICLE}", None) == TEXT
    assert extract_text("<script>never closed", None) == ""


def test_no_pages(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
