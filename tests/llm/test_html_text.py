import time

from carelake.llm.html_text import extract_pages, main_text

STORY = ("It was the best of times and it was the worst of times, in the age of wisdom and in the age of foolishness, "
         "and that is how it was with all of them and with us.")


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script><style>p{{}}</style></head>
    <body class="has-sidebar"><header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
    <div id="cookie-notice">{STORY}</div><div class="ad">{STORY}</div>
    <article><h1>Title &amp;   more</h1><p><b>Bold</b>ly &eacute;<br>new&nbsp;line<p>Short.</p><form><p>Name <input></p></form></article>
    <aside><p>{STORY}</p></aside><section id="comments"><article><p>{STORY}</p></article></section><footer>&copy; x</footer>"""
    assert main_text(page) == "Title & more Boldly é new line Short."


def test_blocks_are_judged_where_nothing_is_named():
    links = "".join(f'<li><a href="/{i}">Some linked words {i}</a></li>' for i in range(5))
    page = f"<body><ul>{links}</ul><div><p>{STORY}</p><p>Short one.</p></div><ul>{links}</ul></body>"
    assert main_text(page) == f"{STORY} Short one."


def test_only_hidden_elements_hide_text():
    for mark in ('<svg class="icon"/>', "<math />", "<svg/>", "<svg><text>no</text></svg>", "<button>no</button>"):
        assert main_text(f"<p>one {mark} two</p><p>three</p>") == "one two three"
    for name in ("button-group", "video-player"):
        assert main_text(f"<{name}><p>one</p></{name}><p>two</p>") == "one two"


def test_values_are_no_markup():
    tags = "<i>x</i>" * 100
    assert main_text(f'<p data-x="{tags}">one</p><p title="x hidden y">two</p>') == "one two"
    assert main_text(f'<article><p title="x hidden y">{STORY}</p><p hidden>no</p></article>') == STORY


def test_parts_that_only_look_like_surroundings():
    page = f'<body><form action="/"><nav><a href="/">Menu</a></nav><div><p>{STORY}</p></div></form></body>'
    assert main_text(page) == STORY
    assert main_text("<body><nav>Menu</nav><form>Name <input></form></body>") == ""
    for name in ("discussion", "related-work"):
        assert main_text(f'<article><p>One.</p><section id="{name}"><p>{STORY}</p></section></article>') == f"One. {STORY}"


def test_broken_pages():
    assert main_text("") == "" and main_text("just text <b>here</b>") == "just text here"
    assert main_text('<p title="a<b>c">q</p>') == "q" and main_text("<p>a<!-- never closed") == "a"
    began = time.time()
    for part in ("<a b='", "<div>", "<!-", "<script>", '<p class="ad"', "<li>x", '<a b=">"', "<a b='>\"' c=\"'"):
        main_text(part * 20_000)
    assert time.time() - began < 30


def test_odd_rows(spark):
    rows = [(1, "u", f"<p>{STORY}</p>"), (2, None, None), (2, None, None), (None, "v", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    got = [tuple(r) for r in extract_pages(pages).collect()]
    assert got == [(1, "u", STORY, len(STORY)), (2, None, "", 0), (2, None, "", 0), (None, "v", "", 0)]
    assert extract_pages(pages.limit(0)).count() == 0
