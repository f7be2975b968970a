"""Main text of pages made up for the test."""

from greenledger.llm.page_text import extract_text, main_text

LONG = "Rivers carry water from the hills to the sea, and fields on both banks live from it."


def test_keeps_the_article_only():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body><header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy now, buy a lot of it today!</div>
    <div class="cookie-notice">We use cookies on this site for many reasons.</div>
    <article><h1>A &amp; B</h1><p><b>First   line<br>goes on<p>{LONG}</p><p>Ok.</p><form>Mail <input></form></article>
    <section id="comments"><p>{LONG}</p></section><aside>{LONG}</aside><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == f"A & B\nFirst line goes on\n{LONG}\nOk."


def test_ratios_choose_between_an_article_and_unmarked_boxes():
    # Nothing but its ratio tells the box before the article from content.
    page = f"<body><div><p>Shop now</p></div><article><h1>Title</h1><p>{LONG * 4}</p><p>{LONG * 3}</p></article></body>"
    assert main_text(page) == f"Title\n{LONG * 4}\n{LONG * 3}"
    assert main_text(page.replace("Shop now", LONG)) == main_text(page)


def test_footer_longer_than_the_article():
    page = f"<body><article><h1>Title</h1><p>Short news.</p></article><footer>{LONG * 5}</footer></body>"
    assert main_text(page) == "Title\nShort news."
    assert main_text(f"<body><footer>{LONG}</footer></body>") == ""


def test_picks_text_regions_without_an_article():
    links = "".join(f"<div><a href='/{i}'>Link {i}</a></div>" for i in range(8))
    page = f"<body><div>{links}</div><div><p>{LONG}</p><p>{LONG} Yes.</p><p>End.</p></div><div>{links}</div></body>"
    assert main_text(page) == f"{LONG}\n{LONG} Yes.\nEnd."


def test_keeps_short_boxes_beside_long_ones():
    texts = [f"{i} {LONG * 7}" for i in range(10)] + ["A short closing remark.", "Written by the river.", "The end of the story."]
    links = "".join(f"<div><a href='/{i}'>Link {i}</a></div>" for i in range(8))
    boxes = "".join(f"<div><p>{t}</p></div>" for t in texts)
    assert main_text(f"<body><div>{links}</div><div>{boxes}</div><div>{links}</div></body>") == "\n".join(texts)
    cells = "<table><tr><td>Year</td><td>Level</td></tr><tr><td>1990</td><td>3 m</td></tr></table>"
    assert main_text(f"<body><div>{links}</div><div>{boxes}{cells}</div></body>") == "\n".join([*texts, "Year", "Level", "1990", "3 m"])


def test_head_without_an_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><style>p{}</style>"
    for start in ("<body>", "", "<body><article>"):
        assert main_text(f"{head}{start}<p>{LONG}</p>") == LONG
    assert main_text(f"{head}{LONG}") == LONG


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (3, "plain words"), (None, "<p>x</b></i><"), (4, "<p>" + "word " * 50000)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert [len(r.text) for r in got] == [0, 0, 11, 11, 2, 249999]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
