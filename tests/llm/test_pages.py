"""Main text of pages: wrappers, repeated headings and pages, and importance against a plain computation.

All pages are made up for the tests.
"""

import random
from itertools import product

import pytest

from shoal.llm.pages import CONTENT_SHARE, UNSEEN_PAGES, importance, main_text

SCHEMA = "page_id long, url string, html string"
WORDS = "pump tank water oxygen feed salmon net sensor north pier".split()


def prose(rng: random.Random, n: int = 12) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(1000)) for _ in range(n))


def texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    return [r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


@pytest.mark.parametrize("page, text", [
    ("<main class='content has-sidebar'><h1>Nets</h1><p>New nets came.</p><div class=comments><p>Nice</p></div></main>", "Nets\nNew nets came."),
    ("<form action=x><div class=menu><a>Home</a></div><h1>Nets</h1><p>New nets came.</p></form>", "Nets\nNew nets came."),
    ("<form><table><tr><td>New nets came.</td></tr></table></form>", "New nets came."),
    ("<div class=no-comments><p>New nets came.</p></div>", "New nets came."),
    ("<article><p>Nets.</p></article><div class=comments><p>A very long comment on these nets and others</p></div>", "Nets."),
    ("<article></article><div class=ad><p>Buy nets</p></div>", ""),
    ("<nav><p>Home</p></nav><footer><p>Nets Ltd</p></footer>", ""),
    ("<p>" + "long " * 300_000 + "</p>", ("long " * 300_000).strip()),
])
def test_single_pages(spark, page, text):
    assert texts(spark, [("https://a.example/1", page)]) == [text]


def test_pages_that_share_an_article_keep_it(spark):
    page = "<div class=ad>{}</div><article><h1>Nets</h1><p>New nets came.</p></article>"
    same = [("https://a.example/1", page.format(i)) for i in range(12)]
    assert texts(spark, same) == ["Nets\nNew nets came."] * 12


def test_recurring_headings_stay_and_frame_goes(spark):
    """Headings of every article stay with it, however large the site; an unmarked frame goes."""
    rng = random.Random(1)
    pages, expected = [], []
    for i in range(400):
        parts = ["Summary", prose(rng), rng.choice("Methods Results Costs".split()), prose(rng)]
        pages.append(("https://a.example/1", "<div class=top>Farms of the north</div><div class=story><h2>{}</h2><p>{}</p><h2>{}</h2><p>{}</p></div>"
                      "<div class=links><ul><li>Home</li><li>Map</li></ul></div>".format(*parts)))
        expected.append("\n".join(parts))
    assert texts(spark, pages) == expected


def test_importance_is_the_chance_to_differ(spark):
    rng = random.Random(3)
    rows = sorted({("h", way, page, rng.randrange(4), rng.randrange(2), 5) for way, page, _ in product("ab", range(9), range(3))})
    found = {r.way: r.importance for r in importance(spark.createDataFrame(
        rows, "host string, way string, page long, text long, style long, chars long")).collect()}
    for way in "ab":
        score = []
        for column in (3, 4):
            shown = {(r[2], r[column]) for r in rows if r[1] == way}
            pages = {page for page, _ in shown}
            others = [sum((other, x) in shown for other in pages if other != page) / (len(pages) - 1 + UNSEEN_PAGES) for page, x in shown]
            score.append(1 - sum(others) / len(others))
        assert found[way] == pytest.approx(CONTENT_SHARE * score[0] + (1 - CONTENT_SHARE) * score[1])


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA + ", host string, frame string")
    assert main_text(table).count() == 0
