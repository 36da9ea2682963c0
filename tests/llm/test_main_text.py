"""The pages are made up for the tests."""

import pytest

from txguard.llm.main_text import extract_main_text, main_text

LONG = "This sentence is long enough to stand for a paragraph of an article, with commas and all. " * 3


def test_article_page():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
        <div class=ad>{LONG}</div><article><h1>Head &amp; line</h1><p><b>{LONG}<br><p>Short.</p><p>a&nbsp;b
        c<i>d</i> &#8364;</p><aside>Aside</aside><form>Mail <input name=x></form><ul><li>One<li>Two</ul>
        <div id="comments"><p>{LONG}</p></div><p>End</p></article><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == "\n".join(["Head & line", LONG.strip(), "Short.", "a b cd €", "One", "Two", "End"])


def test_page_without_an_article_is_cut_to_its_content():
    menu = "".join(f"<div><a href=/{i}>m{i}</a> <a href=/x{i}>n</a></div>" for i in range(12))
    page = f"<body>{menu}<div><p>{LONG}<p>Short<p>{LONG}</div>{menu}</body>"
    assert main_text(page) == "\n".join([LONG.strip(), "Short", LONG.strip()])


def test_text_beside_the_longest_container_stays_however_long_that_is():
    menu = "".join(f"<div><a href=/{i}>m{i}</a></div>" for i in range(12))
    ending = [f"Note {i}" for i in range(9)]
    for n in (1, 5, 60):
        page = f"""<body>{menu}<h1>Heading</h1><div><p>A short section.</p></div><div class=text>{f'<p>{LONG}</p>' * n}</div>
            {''.join(f'<p>{e}</p>' for e in ending)}{menu}</body>"""
        assert main_text(page).split("\n") == ["Heading", "A short section.", *[LONG.strip()] * n, *ending]


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<p> </p><!-- x -->") == ""
    assert main_text("plain words") == "plain words"
    assert main_text(f"<article><p>{LONG}</p><p>end</p></article><foot") == LONG.strip() + "\nend"
    assert main_text("<article><p>1 < 2 and 3 > 2</p></div></b>") == "1 < 2 and 3 > 2"
    assert main_text("<main>" + f"<p>{LONG}</p>" * 3000).count("\n") == 2999
    rows = [(1, "u", f"<p>{LONG}</p>", "x"), (None, None, None, None), (1, "u", f"<p>{LONG}</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    assert got == [(1, "u", LONG.strip(), len(LONG.strip()))] * 2 + [(None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


BODY = "".join(f"<p>{i} {LONG}</p>" for i in range(6))
TEXT = "\n".join(f"{i} {LONG.strip()}" for i in range(6))


@pytest.mark.parametrize("wrapper", [
    'form action="/"', 'div class="site has-sidebar"', 'div class="layout no-sidebar"', 'div class="post comments-open"',
    'div class="sidebar-right"', 'div id="promo"', 'section class="newsletter modal"'])
@pytest.mark.parametrize("inner", ["div", "article"])
def test_what_wraps_the_page_does_not_hide_it(wrapper, inner):
    tag = wrapper.split()[0]
    rest = f'<div class="sidebar">Side</div><div id="comments">{BODY * 3}</div><form>Mail</form>'
    page = f"<body><nav>Menu</nav><{wrapper}><{inner}>{BODY}</{inner}>{rest}</{tag}><footer>End</footer></body>"
    assert main_text(page) == TEXT


@pytest.mark.parametrize("articles", [1, 2, 3, 7])
def test_all_articles_are_kept(articles):
    page = "<div>Intro to the site</div>" + f"<article>{BODY}</article>" * articles + f'<div class="ad">{BODY * 20}</div>'
    assert main_text(page) == "\n".join([TEXT] * articles)
