"""Main text of made-up web pages."""

import pytest

from storelens.llm.pages import main_text, main_text_of

LONG = "This sentence belongs to the article, which is long enough, with commas, to earn its points. "
NAV = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>Shop</a></li></ul></nav>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<html><body>{NAV}<article><h1>Title</h1><p>{LONG}</p></article><footer>&copy; us</footer>", f"Title {LONG.strip()}"),
        (f"<body><div class='menu'>Menu</div><div id=content><h2>Head</h2><p>{LONG}<p>{LONG}</div><div class='comments'><p>{LONG}</p></div>", f"Head {LONG}{LONG.strip()}"),
        (f"<main><p>{LONG}</p><form><label>Mail</label><input></form><aside>{LONG}</aside><p>Short end.</p></main>", f"{LONG}Short end."),
        (f"<div><p>{LONG}</p></div><div class='cookie-notice'><p>{LONG}</p></div>", LONG.strip()),
        (f"<article><p>a<b>b</b>c &amp; d&nbsp;&#233;\n\n  e<br>f</p><script>var x = '<p>no</p>';</script><style>p {{}}</style><p>{LONG}</p></article>", f"abc & d é e f {LONG.strip()}"),
        (f"<article><p>{LONG}<!-- <p>hidden</p> --></p><p hidden>no</p><span class='ad'>no</span><p>yes</p></article>", f"{LONG}yes"),
        ("just text, without any markup", "just text, without any markup"),
        ("<p>1 < 2 and <b>open", "1 < 2 and open"),
        (NAV, ""),
        ("", ""),
        (None, ""),
        ("<div title='never closed><p>x</p>", "x"),
    ],
)
def test_article_text(page, text):
    assert main_text_of(page) == text


def test_sections_of_one_article_stay_together():
    sections = "".join(f"<section><h2>{k}</h2><p>{LONG}</p><p>{LONG}</p></section>" for k in range(3))
    page = f"<body><header>Site</header><article>{sections}</article><div class=related><a href=x>{LONG}</a></div></body>"
    assert main_text_of(page) == " ".join(f"{k} {LONG}{LONG.strip()}" for k in range(3))


def test_short_sections_of_a_plain_page_stay_and_link_lists_go():
    parts = f"<div class=part><p>{LONG * 9}</p></div><div class=part><h2>Last</h2><p>Short end.</p></div>"
    links = "<div class=more><p><a href=a>One more page</a></p><p><a href=b>And another</a></p></div><div><ul><li><a href=c>Top</a></li></ul></div>"
    page = f"<body><div>{parts}{links}<div class=sidebar><p>Beside.</p></div></div></body>"
    assert main_text_of(page) == f"{LONG * 9}Last Short end."


def test_odd_tables_of_pages(spark):
    pages = spark.createDataFrame([(f"<p>{LONG}</p>", "clash")] * 2 + [(None, None), ("", "")], "html string, text string")
    assert sorted(row[0] for row in pages.select(main_text("html")).collect()) == ["", "", LONG.strip(), LONG.strip()]
    assert pages.where("false").select(main_text("html")).count() == 0


def test_deeply_nested_and_very_long_pages(spark):
    pages = [("<div>" * 3000 + LONG,), (f"<p>{LONG}</p>" * 3000,), (None,)]
    found = spark.createDataFrame(pages, "html string").select(main_text("html")).collect()
    assert [len(row[0]) for row in found] == [len(LONG) - 1, 3000 * len(LONG) - 1, 0]
