from sitetally.llm.html_text import extract_main_text, extract_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies, as most sites do, to remember you.</div>
<div class="post"><h1>Title</h1><p>One,  two<br>three <a href="x">link</a> &amp; more.<p>Short.</p>
<div class="ad">Buy now</div><ul><li>first<li>second</ul><p>x &lt; y <span>in</span>line <script>b()</script>end</p>
<section class="comments"><p>I, for one, think, at great length, that this comment, long as it is, isn't the article.</p></section></div>
<form><p>Sign up, please</p></form><footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert extract_main_text(PAGE).split("\n\n") == [
        "Title", "One, two three link & more.", "Short.", "first", "second", "x < y inline end"
    ]


def test_odd_pages():
    assert extract_main_text(None) == extract_main_text("") == extract_main_text("<nav><a>Home</a></nav>") == ""
    assert extract_main_text("only text, no markup") == "only text, no markup"
    assert extract_main_text("<article><p>" + "word, " * 100_000 + "</p></article>").count("word") == 100_000
    assert extract_main_text('<p class="ad">All there is.</p>') == "All there is."


def test_every_row_is_returned(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted(r.n_chars for r in got) == [0, len(extract_main_text(PAGE)), len(extract_main_text(PAGE))]
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_head_without_end_tag():
    text = "A sentence, long enough to count, about one thing."
    for start in ("<body>", "", "<body><div>", "<noscript><img></noscript><div>"):
        assert extract_main_text(f"<html><head><meta charset=utf-8><title>Name</title>{start}<p>{text}</p>") == text
    assert extract_main_text(f"<head><title>Name</title>\n{text}") == text


def test_names_of_layouts_and_topics():
    parts = [f"Sentence {i} of the article, which is long enough, as such sentences go, to earn its points." for i in range(4)]
    body = "".join(f"<p>{x}</p>" for x in parts)
    comments = "".join(f"<article class='comment-body'><p>Comment {i}, short.</p></article>" for i in range(3))
    for page in (
        f"<div class='layout right-sidebar'><div>{body}</div><div class='sidebar'>Latest posts, and more.</div></div>",
        f"<div class='layout right-sidebar'><article>{body}</article><div id='comments'>{comments}</div></div>",
        f"<article class='post category-social'>{body}</article><div id='comments'>{comments}</div>",
        f"<main><div class='post category-social'>{body}</div><div id='comments'>{comments}</div></main>",
        f"<main><article>{body}</article><div id='comments'>{comments}</div></main>",
        f"<article>{body}</article><div class='comments'>{body * 3}</div>",
    ):
        assert extract_main_text(f"<body>{page}<div>One stray line.</div></body>").split("\n\n") == parts, page


def test_inline_names_and_titles_in_banners_lose_no_words():
    page = (
        "<body><div class='menu'><h1>Site</h1></div><article><div class='header-banner'><h1 class='share'>The title</h1></div>"
        "<p>The market <span class='share'>share</span> rose.</p><pre>x = 1 <span class='hljs-comment'># note</span></pre>"
        "<div class='related'><h3>More</h3><p>Other news, and more of it</p></div></article></body>"
    )
    assert extract_main_text(page) == "The title\n\nThe market share rose.\n\nx = 1 # note"
