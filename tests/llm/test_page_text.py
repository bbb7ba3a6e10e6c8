from procnet.llm.page_text import align, article_slots, blocks, main_text, page_report, wrapper

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu {0}</a></li><li>More</li></ul></nav><!-- ad --><div class="ad">Buy {0}</div>
<{1}><h1>Head &amp;amp; {0}</h1><p><b>First
 part&nbsp;{0}<br><p>Second <i>{0}</i>.</p><aside>See also</aside></{2}>
<div id="comments"><p>Nice {0}!</p></div><form><label>Mail</label></form><footer>&copy; {0}</footer></body></html>"""


def article(i):
    return f"Head &amp; {i}\n\nFirst part {i}\n\nSecond {i}."


def test_alignment_finds_repeats_options_and_slots():
    pages = ["<body><h1>A</h1><p>x<p>y<p>z<hr>", "<body><h1>A</h1><h2>opt</h2><p>w", "<body><h1>A</h1><p>v"]
    assert [(p[0], p[1], p[2], p[3]) for p in wrapper(pages)] == [
        ("body>h1", False, False, "A"), ("body>h2", True, False, "opt"), ("body>p", False, True, None)]
    assert align(wrapper(pages[:1]), wrapper(pages[1:])) == wrapper(pages)


def test_article_without_an_article_element_is_told_from_the_template():
    pages = [f"<body><div class=top>Our site</div><div class=text><p>Story {i}</div><div>Terms apply</div>" for i in range(4)]
    names, template = article_slots(wrapper(pages))
    assert [main_text(p, {*names}, {*template}) for p in pages] == [f"Story {i}" for i in range(4)]


def test_long_texts_with_one_opening_are_not_template():
    opening, terms = "The same opening words. " * 20, "Terms apply to all. " * 20
    pages = [f"<body><h1>Title {i}</h1><pre>{opening}Body {i}</pre><div>{terms}</div>" for i in range(4)]
    names, template = article_slots(wrapper(pages))
    assert [main_text(p, {*names}, {*template}) for p in pages] == [f"Title {i}\n\n{opening}Body {i}" for i in range(4)]


def test_pages_of_several_hosts(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i, "article", "article")) for i in range(9)]
    rows += [(20 + i, f"https://B.example:80/{i}", PAGE.format(i, "div class=text", "div")) for i in range(9)]
    rows += [(40, None, None), (41, "x", ""), (None, None, "just text < 5 &lt; 6"), (43, "http://a.example/z", "<article><p>cut o")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, n_chars int")
    got = {r.page_id: r.text for r in page_report(df).collect()}
    assert len(got) == len(rows)
    for i in range(9):
        assert got[i] == article(i) and got[20 + i] == article(i)
    assert (got[40], got[41], got[None], got[43]) == ("", "", "just text < 5 < 6", "cut o")
    assert page_report(df.where("false")).count() == 0


def test_block_names():
    assert [*blocks("<article id=p12><P>a<p>b</article>c")] == [("article.p>p", "a"), ("article.p>p", "b"), ("", "c")]
