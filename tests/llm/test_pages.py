"""Main text through the wrappers of sites made up for the tests."""

import pytest

from carlake.llm import pages
from tests.llm.test_corpus import make_text


def extracted(spark, htmls, host="a.example.org", order=1):
    rows = [(k, f"http://{host}/{k}", html, "mine") for k, html in enumerate(htmls)][::order]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    return [text for _, text in sorted((r.page_id, r.text) for r in pages.extract_main_text(table.repartition(3)).collect())]


def plain_page(k, ending=""):
    """A page without ``article`` or ``main``, as an old template makes it."""
    parts = "".join(f"<p>{make_text(100 * k + n)}</p>" for n in range(k % 3 + 1))
    return (f"<body><table><tr><td>The Daily Tale</td><td>Home</td></tr></table><div class='post-{k}'><h1>Title {k}</h1><div class='text'>{parts}"
            f"<h2>References</h2><p>Source {k}</p>{ending}</div></div><div>All rights reserved</div></body>")


def plain_text(k, *ending):
    return "\n".join([f"Title {k}", *[make_text(100 * k + n) for n in range(k % 3 + 1)], "References", f"Source {k}", *ending])


@pytest.mark.parametrize("order", [1, -1])
def test_wrapper_finds_articles_that_no_tag_marks(spark, order):
    htmls = [plain_page(k, "<p>Postscript</p>" if k == 4 else "") for k in range(8)]
    assert extracted(spark, htmls, order=order) == [plain_text(k, *["Postscript"] * (k == 4)) for k in range(8)]


def test_template_text_around_articles_in_the_same_element_goes(spark):
    htmls = [f"<div>Daily News</div><p>{make_text(k)}</p><h2>More</h2><p>end {k}</p><div>Imprint</div>" for k in range(5)]
    assert extracted(spark, htmls) == [f"{make_text(k)}\nMore\nend {k}" for k in range(5)]


def test_text_inside_articles_stays_however_many_pages_share_it(spark):
    same = make_text(1)
    assert extracted(spark, [f"<div class='ad'>{ad}</div><article><h1>T</h1><p>{same}</p></article>" for ad in ("one", "two")]) == [f"T\n{same}"] * 2
    assert extracted(spark, [f"<div>{ad}</div><p>{same}</p>" for ad in ("one", "two")]) == [f"{ad}\n{same}" for ad in ("one", "two")]
    htmls = [f"<article><p>{make_text(k)}</p><h2>References</h2><div>Read more news</div></article>" for k in range(30)]
    copies = [htmls[1]] * 400 + ["<article><p>alone</p></article>", None, "", "<p>"]
    expected = [f"{make_text(k)}\nReferences\nRead more news" for k in [*range(30), *[1] * 400]] + ["alone", "", "", ""]
    assert extracted(spark, htmls + copies) == expected


def test_a_page_of_another_template_keeps_its_text(spark):
    htmls = [plain_page(k) for k in range(6)] + ["<section><p>Odd one out</p></section>"]
    assert extracted(spark, htmls)[-1] == "Odd one out"


def test_wrappers_stay_as_long_as_their_different_parts():
    streams = [pages.fold([(path, k) for path in ("b/x", "b/y", f"b/{k % 7}", "b/x")], frozenset()) for k in range(200)]
    wrapper = pages.infer_wrapper(streams)
    assert len(wrapper) == 9 and wrapper[0].pages == 200 and wrapper[0].repeated
    assert sum(piece.pages for piece in wrapper) == 600
    assert pages.region_of(wrapper, 200) == "b"


def test_long_pages_and_no_pages(spark):
    long = "".join(f"<p>{n}</p><div>{n}</div>" for n in range(20_000))
    assert extracted(spark, [f"<article>{long}</article>"])[0].count("\n") == 39_999
    assert pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
