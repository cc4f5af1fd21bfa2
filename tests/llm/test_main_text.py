"""Main text of pages unlike each other.  All pages are made up for the tests."""

from __future__ import annotations

import itertools
import random
import time

import pytest

from innkeep.llm import main_text

DRAW = random.Random(9)
NAV = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News of the day</a></li></ul></nav>"
TAIL = "<footer>&copy; all rights and some more words</footer>"
PROSE = "A long sentence of the article with quite a few words in it."


def page(body: str) -> str:
    return f"<html><head><title>T</title></head><body>{NAV}<div class='ad'>Buy this now</div>{body}{TAIL}</body></html>"


@pytest.fixture(scope="module")
def scores(spark):
    pages = [page(f"<article><h1>Title {k}</h1><p>{PROSE}<br>{PROSE}</p><p><b>{PROSE}</b></p></article>") for k in range(60)]
    return main_text.learn_scores(spark.createDataFrame([(x,) for x in pages], "html string"))


ARTICLES = {
    "short list at the end": ("<h1>Title</h1><p>{0}</p><ul><li>one</li><li>two</li><li>three</li></ul>", "Title\n{0}\none\ntwo\nthree"),
    "links": ("<h1><a href=x>Linked title</a></h1><p><a href=a>First</a> {0} <a href=b>last link</a></p>", "Linked title\nFirst {0} last link"),
    "links alone in a list": ("<p>{0}</p><ul><li><a href=x>See this</a></li></ul>", "{0}\nSee this"),
    "table": ("<p>{0}</p><table><tr><th>Year</th><td>1999</td></tr><tr><td>a</td><td>b</td></tr></table>", "{0}\nYear\n1999\na\nb"),
    "nested div": ("<div><div><h2>Part</h2></div><div><div>{0}</div><div>{0}</div></div></div>", "Part\n{0}\n{0}"),
    "figure": ("<p>{0}</p><figure><img src=x><figcaption>A caption</figcaption></figure>", "{0}\nA caption"),
    "own header": ("<header class=banner><h1>Title</h1></header><section class=banner>Lead</section><p>{0}</p>", "Title\nLead\n{0}"),
    "comments": ("<p>{0}</p><div class='comment-list'><p>I disagree with all of it</p></div>", "{0}"),
    "reader comments": ("<p>{0}</p><section id='reader-comments'><div><p>{0}</p></div></section>", "{0}"),
    "advert within": ("<p>{0}</p><div class='box ad-slot'>Buy two of these</div><p>{0}</p>", "{0}\n{0}"),
    "form and sharing": ("<p>{0}</p><form>Your mail<input></form><div class='social_share-links'>Tell friends</div><p>End</p>", "{0}\nEnd"),
    "name of the topic": ("<div class='share-price-report'><p>{0}</p></div><p class='related-work'>More</p>", "{0}\nMore"),
    "quote and code": ("<blockquote>Short</blockquote><p>{0}</p><pre>x = 1</pre>", "Short\n{0}\nx = 1"),
    "references": ("<p>1 &lt; 2&nbsp;&amp; {0}</p><hr><p>End.</p>", "1 < 2 & {0}\nEnd."),
}


@pytest.mark.parametrize("name", ARTICLES)
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main class='site-main'>{}</main>", "<div class='post'>{}</div>",
                                    "<div class='layout right-sidebar'><article>{}</article></div><aside>Other news today</aside>"])
def test_articles_stay_whole(scores, name, around):
    body, wanted = (x.replace("{0}", PROSE) for x in ARTICLES[name])
    if name == "own header" and "post" in around:
        wanted = PROSE
    assert scores.main_text(page(around.replace("{}", body))) == wanted


def test_teasers_outside_the_article_go(scores):
    teasers = "<div><h3>Other news</h3><p>Something else happened in town today</p></div>"
    assert scores.main_text(page(f"{teasers}<article><p>{PROSE}</p></article>{teasers}")) == PROSE


def test_scan_equals_brute_force():
    for _ in range(300):
        scores = [DRAW.choice([-3.0, -1.0, -0.5, 0.0, 1.0, 2.0]) for _ in range(DRAW.randint(0, 14))]
        sums = [sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)]
        start, end = main_text.best_stretch(scores)
        assert sum(scores[start:end]) == max([0.0, *sums])


def test_time_grows_with_the_page_alone(scores):
    start = time.monotonic()
    deep = "<div>" * 100_000 + PROSE + "</p></b>" * 50_000
    assert scores.main_text(deep) == PROSE
    assert scores.main_text("<article>" + "<p>word" * 50_000).count("\n") == 49_999
    assert time.monotonic() - start < 20
