"""Main text of pages built in the test, whose articles are known."""

import random

from portage.llm.extraction import extract, main_text

SCHEMA = "page_id long, url string, html string, host string, path string"


def page(rng, k, template):
    words = lambda n: " ".join(rng.choice(["alpha", "b&amp;c", "caf&eacute;", "x &lt;y&gt;", "d"]) for _ in range(n))
    plain = lambda s: s.replace("&amp;", "&").replace("&eacute;", "é").replace("&lt;", "<").replace("&gt;", ">")
    title, parts = words(3), [words(rng.randrange(1, 40)) for _ in range(rng.randrange(1, 6))]
    body = f"<h1>{title}</h1>" + "".join(rng.choice(["<p>{}</p>", "<p>{}\n", "<p><b>{}<br>", "<div>{}</div>"]).format(
        p.replace(" ", rng.choice([" ", "\n  ", " <i>", "</i> "]))) for p in parts)
    around = words(30)
    start, end = template
    html = (f"<!DOCTYPE html><html><head><title>{around}</title><script>var t='</p>';</script></head><body class='no-sidebar'>"
            f"<header><p>{around}</p></header><nav><a href='/'>{around}</a></nav><!-- <p>{around} --><div class='cookie-notice'>{around}</div>"
            f"{start.format(k)}{body}<form>{around}</form>{end}<aside>{around}</aside><div id='comments'><p>{around * 9}</p></div>"
            f"<footer>&copy; {around}</footer></body></html>")
    return html, " ".join(plain(" ".join([title, *parts])).split())


def test_articles_of_several_templates(spark):
    rng = random.Random(8)
    templates = {"a.example": ("<article>", "</article>"), "b.example": ("<div class='post post-{}'>", "</div>"),
                 "c.example": ("<main><section id='s{}'>", "</section></main>")}
    rows, expected = [], {}
    for k in range(90):
        host = rng.choice(list(templates))
        html, expected[k] = page(rng, k, templates[host])
        rows.append((k, f"https://{host}/{k}", html, "x", None))
    rows += [(100, None, None, None, None), (101, "", "", "", ""), (102, "no url", "just <b>te</b>xt", "", ""), rows[0],
             (103, "https://a.example/", "<article><p>cut off <a href=\"/x", "", "")]
    expected |= {100: "", 101: "", 102: "just text", 103: "cut off"}
    got = extract(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text == expected[r.page_id], r.page_id


def test_a_long_sidebar_does_not_mislead_one_page():
    html = "<body><div class='text'><p>short news</p></div><div class='extra'>" + "filler " * 5 + "</div></body>"
    assert main_text(html, ">body.>div.text") == "short news"


def test_title_and_introduction_are_read_with_the_body():
    body = "long body " * 30
    best = lambda html: main_text(html, None)
    whole = f"Title {body}".strip()
    assert best(f"<body><article><header><h1>Title</h1></header><div class='entry-content'>{body}</div></article></body>") == whole
    assert best(f"<body><main><h1>Title</h1><article><div><p>{body}</div></article></main></body>") == whole
    assert best(f"<body><div><div class='top'><h1>Title</h1></div><div class='text'>{body}</div></div></body>") == whole
    assert best(f"<body><h1>Title</h1><div class='text'>{body}</div><div class='extra'>more</div></body>") == whole
    parts = f"<h1>Title</h1><p>Introduction</p><section>{body}</section><section>{body}</section>"
    for tag in ("article", "main", "div"):
        assert best(f"<body><{tag}>{parts}</{tag}></body>") == f"Title Introduction {body}{body}".strip()


def test_a_layout_around_the_article_is_kept():
    for start in ("<div class='content has-sidebar'>", "<div id='page' class='with-nav'>", "<div class='sidebar-left'>",
                  "<div class='hasSidebar'>", "<div class='comments-open'>"):
        for inner in ("<article><h1>Title</h1><p>some text</p></article>", "<div><h1>Title</h1><p>some text</p></div>"):
            html = f"<body>{start}{inner}<div class='sidebar'>other things</div></div><div class='widget'>more</div></body>"
            assert main_text(html, None) == "Title some text", html
    assert main_text("<body><div class='sidebar-left'><p>only text</p></div></body>", None) == "only text"


def test_empty_table(spark):
    assert extract(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_stray_quote_costs_no_text():
    read = lambda html: main_text(html, None)
    assert read("<p title=it's>one</p><p>they don't go</p><p>last</p>") == "one they don't go last"
    assert read('<div class="a""><p>all</p></div><p class=\'b\'\'>of "it"</p>') == 'all of "it"'
    assert read('<p title="a > b">one</p><p title = \'<c>\'>two</p><p title="open>three</p>') == "one two three"
