"""Article extraction on pages that are made up for the test."""

import html
import random
import re
import time

import pytest

from ridelake.llm import pages


def test_short_last_paragraphs_stay_and_site_names_go():
    site = "<div class='site'>The Daily Example of long and winding site names</div>"
    inner = "<div><div><p>It began.</p></div></div><div class='site'>Inner part</div><p>Last words of the article stand here.</p><p>Fin.</p>"
    dear = {kind: 99.0 for kind in ("div", "/div", "div.site", "/div.site", "p", "/p")}
    for name in ("article", "main"):
        page = f"<html><body>{site}<{name}>{inner}</{name}>{site * 9}</body></html>"
        for costs in ({}, dear):
            assert pages.article(page, costs) == "It began.\nInner part\nLast words of the article stand here.\nFin."


def test_comments_marked_as_articles_are_no_article():
    comments = "<ol id='comments'>" + "<li><article class='comment-body'><p>I beg to differ at length</p></article></li>" * 9 + "</ol>"
    post = "<article class='post category-social'><h1>Title</h1><p>Text.</p>{}</article>"
    assert pages.article(f"<body>{post.format(comments)}</body>", {}) == "Title\nText."
    plain = post.replace(" category-social", "")
    assert pages.article(f"<body><div class='with-sidebar'>{plain.format('')}</div>{comments}</body>", {}) == "Title\nText."


def test_attributes_dont_hide_text():
    page = """<article><p data-id="menu" title='a > b'>One</p><p class="x"">two "three"</p><a href=/x?class=ad>four</a>
    <img alt="class=ad"><p title="menu">five</p><!--> six <!-- no --></article>"""
    assert pages.article(page, {}) == 'One\ntwo "three"\nfour\nfive\nsix'


def test_pages_without_a_mark_use_learned_costs(spark):
    site = "<div class='site'>Example Times</div>"
    labelled = f"<body>{site}<article><p>Some text that stands in an article</p><div>More</div></article>{site}</body>"
    costs = pages.tag_costs(spark.createDataFrame([(labelled,)] * 20, "html string"))
    assert costs["/div.site"] > 2 and "/div" not in costs
    body = "<p>Some other text that is long enough</p><div>Inner</div><p>Fin.</p>"
    assert pages.article(f"<body>{site}{body}{site}</body>", costs) == "Some other text that is long enough\nInner\nFin."
    assert pages.article(f"<body><div class='no-sidebar'>{body}</div></body>", costs).endswith("Fin.")


@pytest.mark.parametrize("junk", ["<nav>", "<script>", '<a b="', "<a b='", "<!x", "<div class=ad>", "</div>", "<article>"])
def test_broken_pages_take_time_in_proportion(junk):
    def seconds(size):
        begin = time.process_time()
        pages.article("<p>Hello</p>" + junk * (size // len(junk)), {})
        return time.process_time() - begin

    assert seconds(800_000) < 12 * seconds(200_000) + 0.5


def test_extraction_equals_the_text_that_pages_were_built_from():
    rng = random.Random(5)
    words = ["tea", "a & b", "<sign>", "élan", "x", "“so”", "1 > 0"]
    for _ in range(200):
        blocks = [[rng.choice(words) for _ in range(rng.randint(1, 9))] for _ in range(rng.randint(1, 8))]
        aside = rng.choice(["<nav>{}</nav>", "<div class='ad box'>{}</div>", "<aside>{}</aside>", "<form>{}<input></form>"]).format("No, not this. " * rng.randint(1, 30))
        parts = []
        for block in blocks:
            name = rng.choice(["p", "div", "li", "h2", "blockquote"])
            inner = rng.choice([" ", "\n  ", "&nbsp;"]).join(f"<b>{html.escape(w)}</b>" if rng.random() < 0.2 else html.escape(w) for w in block)
            parts.append(f"<{name}>{inner}</{name}>" + rng.choice(["", "", aside]))
        page = f"<html><head><title>T</title></head><body>{aside}<article>{''.join(parts)}</article>{aside}<p>Beside it</p></body></html>"
        assert pages.article(page, {}) == "\n".join(re.sub(r"\s+", " ", " ".join(b)) for b in blocks)
