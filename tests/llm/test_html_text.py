import itertools
import random

from meridian.llm import html_text

# A made-up page with the furniture that surrounds an article.
PAGE = """<body><header class="site"><a href=/>Home</a> My Site</header><div id="wrapper"><div class="cookie-banner">We use
cookies on this site.</div><div class="main-content"><h1>Title &eacute; here</h1><p>First paragraph of the   story,
<a href=x>and a link</a>.</p><aside>Related things to read next</aside><p>Short.</p><ul><li>one<li>two</ul>
<form><label>Email</label><input></form><p>Last one.</p><section id="comments"><p>Great article, thanks for it!</p></section>
</div><div class="sidebar"><p>Popular posts of this week</p></div></div><footer><p>Copyright</p></footer></body>"""


def test_furniture_is_left_out():
    assert html_text.main_text(PAGE) == "Title é here First paragraph of the story, and a link. Short. one two Last one."
    assert html_text.main_text("just text") == "just text"


def test_names_of_wrappers_tell_about_the_layout():
    # Made-up pages whose outer elements are named after furniture that they hold.
    article = "<article><h1>Title</h1><p>The story itself is told in this paragraph.</p></article>"
    rest = ('<div class="sidebar"><p>Popular posts</p></div><div id="comments"><article><p>Great, thanks!</p></article></div>'
            '<div class="related"><article><p>Read this next</p></article></div>')
    text = "Title The story itself is told in this paragraph."
    for page in (f'<body class="has-sidebar">{article}{rest}</body>',
                 f'<html class="no-cookie"><body class="comments-open"><main>{article}</main>{rest}</body></html>',
                 f'<body class="has-sidebar"><p>{text}</p></body>',
                 f'<body><div class="with-sidebar"><div>{article}</div>{rest}</div></body>',
                 f'<body><div class="sidebar-right"><main><h1>Title</h1><p>{text[6:]}</p></main>{rest}</div></body>'):
        assert html_text.main_text(page) == text


def test_head_without_end_tag():
    for page in ("<html><head><title>Name</title><meta charset=utf-8><body><p>Some text.</p></body></html>",
                 "<head><title>Name</title><p>Some text.</p>", "<head><title>Name</title>\nSome text."):
        assert html_text.main_text(page) == "Some text."


def test_cut_costs_no_more_than_any_labelling():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randrange(1, 9)
        gain = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(i, j): rng.uniform(0, 1.5) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def cost(labels):
            return (sum(abs(g) for g, x in zip(gain, labels) if (g > 0) != x)
                    + sum(w for (i, j), w in edges.items() if labels[i] != labels[j]))
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(html_text.minimum_cut(gain, edges)) - best) < 1e-9


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "<p>one</p><p>two", "z")], "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    assert found == {1: ("", 0), 2: ("", 0), 3: ("one two", 7)}


def test_form_or_mixed_name_around_the_page():
    # Made-up pages that are wrapped in one form, or in an element named like content and like furniture.
    text = "Title The story itself is told in this paragraph, and it goes on for a while."
    body = f'<nav><a href=/>Home</a></nav><div><h1>Title</h1><p>{text[6:]}</p></div><footer>Copyright</footer>'
    assert html_text.main_text(f'<body><form action="page.aspx">{body}</form></body>') == text
    assert html_text.main_text(f'<body><div class="post-text share-price">{body}</div></body>') == text
    comments = f'<div class="comments comment-text"><p>{text} {text}</p></div>'
    assert html_text.main_text(f"<body><p>{text}</p>{comments}</body>") == text


def test_deep_nesting_takes_memory_in_proportion():
    blocks = html_text._Blocks()
    found = blocks.found("<div>word " * 30_000)
    assert len(found) == 30_000 and len(blocks.parent) == 30_001
    assert all(isinstance(x, int) for x in found[-1][3:])


# Made-up pages whose markup tells articles from furniture, where most short lines without an end mark are.
MARKED = ["<body><nav><ul><li>Top news {0}<li>Sport {0}<li>All videos</ul></nav><article><h1>The market</h1><p>In the year {0} the river rose again and the "
          "town moved its market up the hill.</p><p>Nobody has moved it back since then, though many asked.</p></article>"
          "<footer>Our {0} terms</footer></body>".format(k) for k in range(40)]
# The same kind of page without such markup.
PLAIN = ("<body><div><div>Latest {0}</div><div>Sport</div><div>Win a car</div></div><div><p>The bridge was closed for {0} days after the flood "
         "had passed.</p><p>Then it opened</p><p>People crossed it by night, long before the mayor cut the ribbon.</p></div></body>")


def test_learned_costs_and_the_cut_find_the_text_of_plain_pages(spark):
    weights = html_text.learn_weights(spark.createDataFrame([(x,) for x in MARKED], "html string"))
    story = ("The bridge was closed for 3 days after the flood had passed. Then it opened "
             "People crossed it by night, long before the mayor cut the ribbon.")
    assert html_text.main_text(PLAIN.format(3), weights) == story
    assert html_text.main_text(PLAIN.format(3)) != story  # untaught, the short lines on top stay
    # By its own text the short paragraph is furniture; its neighbours pull it over.
    own = sum(w * x for w, x in zip(weights, html_text._features("Then it opened", 0)))
    assert own < 0
    assert html_text.main_text("<p>Short", weights) == "Short"


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "html string")
    assert html_text.learn_weights(empty) == html_text.UNTAUGHT
    assert html_text.learn_weights(spark.createDataFrame([(None,), ("",), ("<p>x",)], "html string")) == html_text.UNTAUGHT
    assert html_text.extract_text(empty).count() == 0
