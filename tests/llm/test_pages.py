import random

from skusync.llm.pages import extract_main_text, own_text, page_lines, shared_lines


def test_shared_lines_are_a_longest_common_subsequence():
    for seed in range(200):
        rng = random.Random(seed)
        a, b = ([rng.choice("abcdef") for _ in range(rng.randrange(14))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared, rest = sorted(shared_lines(a, b)), iter(b)
        assert len(shared) == best[-1][-1]
        assert all(a[i] in rest for i in shared)


def text_of(html):
    return [t for t, _ in page_lines(html)]


def test_markup_decides_first():
    assert text_of("<nav><ul><li>Menu</ul></nav><p>One &amp;\n two<br>three<p>Four<script>var a='</p>'</script></p>") == ["One & two three", "Four"]
    assert text_of("<header>Site</header><article><header><h1>Title</h1></header><p>Text<div class='reader-comments'><p>Me too</div></article>") == [
        "Title", "Text"]
    assert text_of("<div id=cookie-notice>Accept<div>all</div></div>text<!-- <p>no --><style>p{}</style>") == ["text"]
    assert text_of("<div class='site-header'>Site</div><div class='post-header'>Title</div><div class=gdpr-banner>OK?</div>Text") == ["Title", "Text"]
    assert text_of("a < b, <b>bold</b>er <a href='x>y'>link</a> <unclosed") == ["a < b, bolder link <unclosed"]
    assert text_of("<p class=ad>Buy<p>Read") == ["Read"]
    assert text_of("<p class=ad><b>Buy<p>Read<p>on") == ["Read", "on"]
    assert text_of("<p>One<svg class='a/b' /><p>Two<math/>!<svg><path d='' /></svg>") == ["One", "Two!"]
    assert text_of("") == text_of("<script>never closed") == []


def test_what_holds_the_article_is_no_side_element():
    for start in ("<div class='content-sidebar-wrap'><main>", "<div class=no-sidebar>", "<div class='widget Blog'>", "<main><article class='post has-comments'>",
                  "<article class='post comments'>", "<div class=sidebar><article>"):
        assert text_of(f"<div class=ad>Buy</div>{start}<h1>Title</h1><p>Text<div class=comments>Me too</div>") == ["Title", "Text"]
    assert text_of("<article>Text</article><div class=related><article>Other</article></div>") == ["Text"]


def test_articles_keep_text_whose_markup_only_hints_at_side_elements():
    for part in ("<pre>x = 1 <span class='hljs-comment'># one</span></pre>", "<pre>x = 1 <span class='token comment'># one</span></pre>",
                 "<h2 id=comments>x = 1 # one</h2>", "<h2 id='cookies'>x = 1 # one</h2>", "<section id=cookies>x = 1 # one</section>",
                 "<section class='related-work'>x = 1 # one</section>", "<p><math><mi>x</mi> = <mn>1</mn><annotation>x=1</annotation></math> # one"):
        for start in ("<article>", "<div>"):
            assert text_of(f"{start}<p>Text</p>{part}") == ["Text", "x = 1 # one"], part
    for part in ("<div class='comment-list'>", "<ul class='share-buttons'>", "<div id=comments>", "<section class='related-posts'>", "<div class=ad-slot-3>"):
        assert text_of(f"<article><p>Text</p>{part}Other") == ["Text"], part


def test_the_nearest_page_settles_unclear_parts_of_an_article(spark):
    page = "<article><h1>Page {0}</h1><p>Same words.</p><div class='newsletter-pitch'><p>Get our letter</p><p>Only {0}</p></div></article>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(4)] + [(9, "http://other.example/", page.format(9))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(1)).collect()}
    alone = found.pop(9)
    assert alone == "Page 9\nSame words.\nGet our letter\nOnly 9"
    assert sum(text == f"Page {i}\nSame words.\nOnly {i}" for i, text in found.items()) >= 3


def test_a_copy_of_its_neighbour_keeps_its_text():
    lines = [("a", False), ("b", False)]
    assert own_text(lines, lines) == "a\nb"
    assert own_text([*lines, ("c", False)], lines) == "c"
    assert own_text([("a", True), ("b", False), ("c", False)], lines) == "a\nc"


def test_lines_shared_with_the_nearest_page_go(spark):
    site = "<body><div>My site</div><div>{}</div><div>Follow us</div></body>"
    rows = [(i, f"http://h.example/a/{i}", site.format(f"Page {i}"), 0) for i in range(1, 6)]
    rows += [(6, "http://other.example/", site.format("Alone"), 0), (7, None, "<p>No URL", 0), (8, "http://h.example/a/8", None, 0), (9, "x", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path long").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = {r.page_id: r.text for r in extract_main_text(pages.repartition(1)).collect()}
    assert found[6] == "My site\nAlone\nFollow us" and found[7] == "No URL" and found[8] == found[9] == ""
    assert sum(found[i] == f"Page {i}" for i in range(1, 6)) >= 3
    assert extract_main_text(pages.where("false")).count() == 0


def test_copies_are_compared_with_another_page(spark):
    site, a, b = "<div>My site</div>{}<div>Follow us</div>", "<p>" + "One river. " * 20, "<p>" + "Two bridges. " * 20
    rows = [(1, "http://h.example/a", site.format(a)), (2, "http://h.example/a?print", a + "<p>Printed"), (3, "http://h.example/a?x", site.format(a)),
            (4, "http://h.example/b", site.format(b))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(1)).collect()}
    one, two = (("One river. " * 20).strip(), ("Two bridges. " * 20).strip())
    assert found == {1: one, 2: f"{one}\nPrinted", 3: one, 4: two}
