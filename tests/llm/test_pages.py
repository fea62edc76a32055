"""Main text of small web pages made up for these tests."""

import time

from ontrack.llm import pages


def test_the_tree_has_learned_its_examples():
    tree = pages.trained()
    right = []
    for page in pages.EXAMPLES:
        found = pages.blocks(page)
        right += [b.text.startswith("+") == d for b, d in zip(found, tree.decide(pages.described(found)), strict=True)]
    assert sum(right) / len(right) > 0.95


def test_blocks_join_inline_text_and_skip_what_is_not_shown():
    page = "<style>p{}</style><p>A<b>B</b>&amp;<br>C <!-- <p> no --> D<script>var t='</p>';</script>\n E<p>F<div title='a > b'>&lt;p&gt;</div>"
    assert [b.text for b in pages.blocks(page)] == ["AB& C D E", "F", "<p>"]


def test_articles_lose_what_stands_around_them(spark):
    page = (
        "<html><body class='with-sidebar'><header><h2>The Daily Page</h2></header><nav><ul><li><a href=/a>News</a></ul></nav>"
        "<div class='cookie-banner'>We count visits with cookies, as this notice of more than a few words tells every visitor.</div>"
        "<article><h1>Title</h1><p>One.<p>Two &amp; three.<div class=ad>Buy now.</div><ul><li>four</li></ul></article>"
        "<div id='comments'><p>I have read this twice and liked it both times, so thank you for writing it down.</p></div>"
        "<aside>More from us</aside><footer>&copy; us</footer>"
    )
    plain = "<p>" + "A page without any landmark still has its text in long paragraphs of plain words. " * 3
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (3, "v", "<nav>x</nav>"), (4, "w", "<article>cut off <b"), (None, "x", plain + plain)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = [tuple(r) for r in pages.extract_text(table).collect()]
    assert found[0] == (1, "u", "Title\nOne.\nTwo & three.\nfour")
    assert found[1:4] == [(2, None, ""), (3, "v", ""), (3, "v", "")] and found[4][2].startswith("cut off")
    assert found[5][2].count("\n") == 1 and pages.extract_text(table.limit(0)).count() == 0


def test_long_pages_take_time_in_proportion():
    tree, start = pages.trained(), time.monotonic()
    for page in ("<" * 200_000, "<a b" * 50_000, "<!--" * 50_000, "<div>" * 30_000 + "x" + "</p>" * 3_000, "<article>" + "<p>word " * 50_000):
        pages.main_text(page, tree)
    assert time.monotonic() - start < 20
