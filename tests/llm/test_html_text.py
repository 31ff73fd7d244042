import pytest

from paylens.llm.html_text import extracted, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home</a></li><li>News</ul></nav>
<div class="cookie-notice">We use cookies, accept them all to go on reading this page.</div>
<div class="content"><h1>Fish &amp; chips</h1><p>First  <b>bold</b>\n text&#33;<br>goes on for quite a while here.</p>
<p>Yes.<p>An unclosed paragraph, then a form<form><input>Your name</form>
<blockquote>Quoted words that are long enough to count.</blockquote></div>
<div id="comments"><p>A reader wrote a rather long remark about fish and chips here.</p></div>
<aside>Read also</aside><footer>&copy; 2024</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n") == [
        "Fish & chips",
        "First bold text! goes on for quite a while here.",
        "Yes.",
        "An unclosed paragraph, then a form",
        "Quoted words that are long enough to count.",
    ]


PROSE = "Long sentences fill the body of this article and go on for quite a while. " * 20
MENU = "<div>" + "".join(f'<a href="/{i}">Page {i}</a><br>' for i in range(20)) + "</div>"


@pytest.mark.parametrize("holder", ["article", "main", "div", "section"])
def test_short_lines_around_an_inner_element_stay(holder):
    lines = ["Title", "By a writer", "Monday", "Intro", PROSE.strip(), PROSE.strip(), "Closing", "Thanks", "End"]
    inner = f"<div><p>{PROSE}</p><p>{PROSE}</p></div>"
    page = f"<{holder}><h1>Title</h1><p>By a writer<p>Monday<p>Intro</p>{inner}<p>Closing<p>Thanks<p>End</p></{holder}>"
    assert main_text(f"<body>{MENU}{page}</body>").split("\n") == lines
    assert main_text(page).split("\n") == lines


def test_every_section_stays():
    sections = f"<section><h2>One</h2><p>{PROSE * 6}</p></section><section><h2>Two</h2><p>{PROSE}</p></section>"
    for page in (f"<article>{sections}</article>", f"<body>{MENU}<div>{sections}</div></body>", sections):
        assert main_text(page).split("\n") == ["One", (PROSE * 6).strip(), "Two", PROSE.strip()]


@pytest.mark.parametrize("name", ["content has-sidebar", "social-policy", "social", "sidebar widget"])
def test_names_do_not_hide_the_article(name):
    headings = '<h2 id="related-work">Related work</h2><p class="notice">Mind this.</p><h2 id="comments">Comments</h2>'
    got = main_text(f'<body>{MENU}<div class="{name}"><h1>Title</h1><p>{PROSE}</p>{headings}<p>{PROSE}</p></div></body>')
    assert got.split("\n") == ["Title", PROSE.strip(), "Related work", "Mind this.", "Comments", PROSE.strip()]


def test_article_in_parts_of_one_name_or_in_a_form():
    parts = f'<div class="widget"><p>{PROSE}</p></div>' * 3
    assert main_text(f"<body>{parts}</body>").split("\n") == [PROSE.strip()] * 3
    assert main_text(f"<body><form><p>{PROSE}</p></form></body>") == PROSE.strip()


def test_long_surroundings_beside_a_short_article():
    page = f'<div class="ad">{PROSE}</div><article><h1>Title</h1><p>Short.</p></article><div id="site-comments">{PROSE}</div>'
    assert main_text(f"<body>{page}</body>") == "Title\nShort."


@pytest.mark.parametrize(
    "inside, text",
    [
        ("See this page<svg><title>icon</title><path/></svg> for more.", "See this page for more."),
        ("One<script>var a = 1;</script> two<noscript>three</noscript>.", "One two."),
        ("The sum <math><mi>a</mi><mo>+</mo><mi>b</mi></math> is odd.", "The sum a+b is odd."),
        ("<ruby>Tokyo<rp>(</rp><rt>capital</rt><rp>)</rp></ruby> is <my-mark>large</my-mark>.", "Tokyo(capital) is large."),
        ('Part of <span hidden="until-found">this</span> text<span hidden> not</span>.', "Part of this text."),
    ],
)
def test_elements_inside_a_paragraph_do_not_split_it(inside, text):
    page = f"<article><h1>Title</h1><p>{PROSE}</p><p>{inside}</p></article>"
    assert main_text(f"<body>{MENU}{page}</body>").split("\n") == ["Title", PROSE.strip(), text]


def test_menu_with_deeply_nested_links():
    link = f'<li><a href="/x">{"<span>" * 6}A page of this site{"</span>" * 6}</a></li>'
    menu = f"<div><ul>{link * 30}</ul></div>"
    for article in (f"<div><h1>Title</h1><p>{PROSE}</p></div>", f"<article><h1>Title</h1><p>{PROSE}</p></article>"):
        assert main_text(f"<body>{menu}{article}</body>").split("\n") == ["Title", PROSE.strip()]


@pytest.mark.parametrize(
    "beside",
    [
        '<section id="comments"><h2>Comments</h2><p>A reader wrote a rather long remark about this.</p></section>',
        '<div class="comment-thread"><p>A reader wrote a rather long remark about this.</p></div>',
        '<p class="ad">Buy now, as long as it is cheap.</p>',
        '<p class="ad">Buy now, without an end tag.<div class="notice">We have new terms of use.</div>',
        '<div class="ad-slot">Buy now.</div><div class="google-ad">And this.</div>',
        '<div class="newsletter-signup"><p>Get our letter every week.</p></div>',
    ],
)
def test_surroundings_inside_and_beside_the_article(beside):
    wanted = ["Title", PROSE.strip(), "Thanks."]
    inner = f"<h1>Title</h1><p>{PROSE}</p>{beside}<p>Thanks.</p>"
    for page in (f"<article>{inner}</article>", f"<main><article>{inner}</article>{beside}</main>", f"<div>{inner}</div>{beside}"):
        assert main_text(f"<body>{MENU}{page}</body>").split("\n") == wanted


def test_headers_and_headings_outside_the_article():
    article = f'<article><div class="header"><h2>Title</h2></div><p>{PROSE}</p></article>'
    for header in ('<div id="header">The site of fish</div>', '<div class="site-header"><h1>The site of fish</h1></div>', "<h1>The site of fish</h1>"):
        page = f"<body>{header}<p>Slogan</p>{article}<p>All rights reserved</p></body>"
        assert main_text(page).split("\n") == ["Title", PROSE.strip()]


def test_empty_table_and_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "plain text"), (4, "<p>cut off <b>in a ta"), (5, "<div>" * 3000 + "deep"), (6, "<p>x</p>" * 20000), (7, "</div>&#0;&bogus;<")]
    df = spark.createDataFrame([(i, h, "x") for i, h in pages], "page_id long, html string, text string")
    got = {r.row.page_id: r.text for r in extracted(df, ["page_id", "text"]).collect()}
    assert (got[1], got[2], got[3], got[5]) == ("", "", "plain text", "deep")
    assert extracted(df.limit(0), ["page_id"]).collect() == []
    assert got[4].startswith("cut off") and got[6] == "\n".join("x" * 20000) and len(got) == 7
