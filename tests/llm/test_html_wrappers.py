import itertools
import json
import random

from tallyflow.llm import html_wrappers
from tallyflow.llm.html_wrappers import Node, extract_text, fold, page_tree

PAGE = """<!DOCTYPE html><html><head><title>t</title></head><body><nav><ul>{links}</ul></nav>
<div class="ad">Buy!</div>{body}<form><p>Search</p></form><footer>Imprint</footer><script>"</p>"</script></body></html>"""


def page(body, links=3):
    return PAGE.format(links="".join(f"<li><a href=/{i}>link {i}</a>" for i in range(links)), body=body)


def test_repeated_elements_and_groups_fold():
    assert page_tree("<ul><li>a<li>b<li>c</ul>").expression() == "<page><ul>(<li>#</li>)+</ul></page>"
    nodes = fold([Node(k) for k in ("h2", "p", "p", "h2", "p", "h2", "p", "hr")])
    assert [n.key for n in nodes] == ["(h2 p)", "hr"] and nodes[0].repeated


def test_elements_that_only_some_pages_have_become_optional():
    whole = page_tree("<h1>a</h1><p>b")
    whole.take(page_tree("<h1>c</h1><table><tr><td>d</table><p>e"))
    assert whole.expression() == "<page><h1>#</h1>(<table><tr><td>#</td></tr></table>)?<p>#</p></page>"


def test_articles_are_extracted_without_their_surroundings(spark):
    bodies = {
        1: ("<article><h1>A &amp; B</h1><p>One<br>two <b>three<p>four&nbsp; five\n six</article>",
            "A & B\nOne two three\nfour five six"),
        2: ("<article><h1>C</h1><p>seven</p><div class='comments'><p>First!</p></div></article>", "C\nseven"),
        3: ("<article><p>eight<aside>more</aside><ul><li>nine<li>ten</ul></article>", "eight\nnine\nten"),
        4: ("", ""),
        5: ("<article><p>unclosed <b>text", None),
    }
    rows = [(i, "http://a.test/x", page(body), "h") for i, (body, _) in bodies.items()]
    text = "long enough to hold most of this page's text, and without links in it"
    rows += [(6, "https://u@B.test:80?x", page(f"<div id=c7><h2>D</h2><p>{text}</p><p>{text}</p></div>"), "h"),
             (7, None, None, None), (8, "no url", "", ""), (9, "http://a.test", "plain < text", ""),
             (9, "http://a.test", "plain < text", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "host", "text"]
    got = {r["page_id"]: r["text"] for r in found.collect()}
    assert found.count() == len(rows)
    for i, (_, want) in bodies.items():
        assert want is None or got[i] == want
    assert got[5].startswith("unclosed text")
    assert got[6] == f"D\n{text}\n{text}"
    assert got[7] == got[8] == ""
    assert extract_text(pages.limit(0)).count() == 0


def texts_of(*pages):
    """Each page's article by the wrapper of them all."""
    whole = page_tree(pages[0])
    for html in pages[1:]:
        whole.take(page_tree(html))
    wrapper = json.dumps(whole.to_list())
    return [html_wrappers.extract(html, wrapper).split("\n") for html in pages]


def test_names_of_page_wide_elements_do_not_drop_the_article():
    story = "<h1>A</h1><p>a story that is longer than all that stands around it"
    want = story[4:].split("</h1><p>")
    menu, comments = "<div class=menu>b</div>", "<div id=comments><article><p>First!</article></div>"
    for html in (f"<body class='single no-sidebar'>{menu}<article>{story}</article>{comments}",
                 f"<body class=header-fixed>{menu}<div>{story}</div>",
                 f"<body><div class=has-sidebar>{menu}<main class=with-comments>{story}</main></div>",
                 f"<body><div class=has-sidebar>{menu}<div>{story}</div></div>"):
        assert texts_of(html) == [want]


def test_paragraphs_that_alternate_with_adverts_are_kept():
    parts = "".join(f"<p>part {i}</p><div class=ad>Buy!</div>" for i in range(4))
    want = [f"part {i}" for i in range(4)]
    assert texts_of(f"<article>{parts}</article>") == texts_of(f"<body>{parts}") == [want]


def test_every_block_of_an_article_finds_its_slot():
    def article(*names):
        return "<article>" + "".join(f"<{n}>{n} {i}</{n}>" for i, n in enumerate(names)) + "</article>"

    pages = [("p", "figure", "h2", "p"), ("p", "ul", "h2", "ul")]
    assert texts_of(*(article(*p) for p in pages)) == [[f"{n} {i}" for i, n in enumerate(p)] for p in pages]

    rng = random.Random(5)

    def blocks(depth):
        return "".join(f"<{n}>{blocks(depth - 1) if depth and n in ('section', 'div') else next(number)}</{n}>"
                       for n in rng.choices(["p", "h2", "figure", "section", "div"], k=rng.randrange(1, 7)))

    for _ in range(60):
        number = itertools.count()
        pages, wanted = [], []
        for _ in range(12):
            start = next(number) + 1
            pages.append(f"<article>{blocks(2)}</article>")
            wanted.append([str(n) for n in range(start, next(number))])
        assert texts_of(*pages) == wanted


def test_without_an_article_element_all_but_the_surroundings_is_kept():
    parts = [f"part {i}" for i in range(9)]
    body = "".join(f"<{'h2' if i % 2 else 'p'}>{t}</{'h2' if i % 2 else 'p'}>" for i, t in enumerate(parts))
    links = "<ul><li><a href=/>more</a><li><a href=/>stories</a></ul>"
    assert texts_of(f"<body>{body}") == [parts]
    assert texts_of(f"<body><nav>Home</nav><h1>Title</h1><p>Lead</p><div>{body}</div>{links}<div class=ad>Buy!</div>") \
        == [["Title", "Lead", *parts]]
    linked = "".join(f"<p><a href=/{i}>{t}</a></p>" for i, t in enumerate(parts))
    assert texts_of(f"<body><h1>Title</h1><div>{linked}</div>") == [["Title", *parts]]


def test_a_head_may_lack_its_tags():
    inner = "<meta charset=utf-8><title>t</title><style>p{}</style><link rel=icon href=i>"
    for head in (f"<head>{inner}</head><body>", f"<head>{inner}<body>", f"<head>{inner}", inner):
        for body in ("<p>one<p>two", "<article><p>one<p>two</article>"):
            assert texts_of(f"<!DOCTYPE html><html>{head}{body}") == [["one", "two"]]


def test_broken_markup_ends():
    for html in ("<", "<p", "<!--" * 3000, "<a b='" * 3000, "<script>" * 3000, "<div>" * 900 + "x", "</p>" * 3000):
        assert isinstance(html_wrappers.page_tree(html), Node)


def test_article_text_is_kept_whatever_it_looks_like():
    links = "<ul><li><a href=/1>first source</a><li><a href=/2>second source</a></ul>"
    assert texts_of(f"<article><p>a</p>{links}<p>b</article>") == [["a", "first source", "second source", "b"]]
    for inner in ("<p class=share-price>12 up</p>", "<div class=search-tips><p>12 up</p></div>",
                  "<header><h2>12 up</h2></header>", "<div class=entry-header><h2>12 up</h2></div>"):
        assert texts_of(f"<article><p>a</p>{inner}<p>b</article>") == [["a", "12 up", "b"]]
    for inner in ("<div class=share-buttons>Tell!</div>", "<div id=site-search-box>Find</div>",
                  "<header>Home</header>", "<div class=related-posts><h2>More</h2></div>"):
        assert texts_of(f"<article><p>a</p>{inner}<p>b</article>") == [["a", "b"]]


def test_names_that_differ_by_page_do_not_grow_the_wrapper(spark, tmp_path):
    def wrapper_of(number):
        rows = [("h", page(f"<article class='story tag-{'abcdefgh'[i % 8]}{chr(97 + i // 8 % 26)}{chr(97 + i // 208)}'>"
                           f"<p>{i}</p></article><div class='ad x{chr(97 + i % 26)}'>Buy!</div>")) for i in range(number)]
        pages = spark.createDataFrame(rows, "_host string, html string")
        names = html_wrappers.shared_names(pages, str(tmp_path / str(number)))
        assert names.first()["_names"] == ["", "ad", "story"]
        return html_wrappers.infer_wrappers(pages.join(names, "_host")).first()["_wrapper"]

    small, large = wrapper_of(50), wrapper_of(800)
    assert len(large) < len(small) + 50  # the numbers of characters have more digits
    assert "tag" not in large


def test_large_tables_of_wrappers_are_joined(spark):
    rows = [(i, f"http://{i % 3}.test/", page(f"<article><p>{i}</article>")) for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for small in (0, 1 << 20):
        found = extract_text(pages, small)
        assert {r["page_id"]: r["text"] for r in found.collect()} == {i: str(i) for i in range(9)}
