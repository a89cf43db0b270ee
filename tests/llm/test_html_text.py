"""Main text of small made-up pages."""

import pytest

from quillspark.llm.html_text import Page, main_text

LONG = "A sentence of the article that is long enough to count, with a comma or two."
PAGES = [
    (None, ""), ("", ""), ("plain text", "plain text"), ("x < y &amp; z <b", "x < y & z"),
    (f"<html><body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p><b>{LONG}<br><p>Two\n  <i>w</i>ords</p>"
     "</article><footer>&copy; us</footer>", f"Title\n{LONG}\nTwo words"),
    (f"<article><header><h1>T</h1></header><p>{LONG}</p><div class='ad box'>Buy</div><section><p>End</p></section>"
     f"</article><div id=comments><p>{LONG * 3}</p></div>", f"T\n{LONG}\nEnd"),
    (f"<div class=sidebar>{LONG}</div><div class=content><p>{LONG}</p><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>"
     "<script>if (a<b) '</p>'</script><form><p>Name</p></form></div>", f"{LONG}\na\nb\nc\nd"),
    (f"<header><p>{LONG}</p></header><main><p>{LONG}</p><!-- <p>no</p> --><style>p{{}}</style></main>", LONG),
    (f"<div class='site has-sidebar'><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class='search'><main><p>{LONG}</p></main></div><div class='x menu'>{LONG}</div>", LONG),
    (f"<div id=modal><p>{LONG}</p></div><p class=share>Tell</p>", LONG),
    (f"<p>{LONG}</p>\n<b>a</b>\n<i>b</i>", f"{LONG}\na b"),
    (f"<p title=it's>{LONG}</p><p title='a > b' id=\"c>\">It isn't over.</p>", f"{LONG}\nIt isn't over."),
    (f"<h1>Title</h1><div class=text><p>{LONG}</p><p>{LONG}</p></div><div><p>Short end.</p></div><ul><li><a href=/>Home</a></ul>",
     f"Title\n{LONG}\n{LONG}\nShort end."),
    (f"<main><h1>Title</h1><article><p>{LONG}</p></article></main>", f"Title\n{LONG}"),
    (f"<article><p>{LONG}</p></article><div id=comments><article>{LONG * 3}</article></div>"
     f"<div class=sidebar><article><h2>Read on</h2>{LONG}</article></div>", LONG),
    (f"<article><p>{LONG}</p><section><article class='comment odd'><p>{LONG * 9}</p></article></section></article>", LONG),
    (f"<div><p>{LONG}</p></div><ol class=comments><li>{LONG * 9}</ol>", LONG),
    ("<div>" * 100_000 + "deep", "deep"), ("<b><li>" * 50_000 + "deep" + "</i></b>" * 50_000, "deep"),
    ("<div>" * 3000 + "deep" + "</div>" * 10, "deep"), ("<p " + "a='" * 5000, ""),
]


@pytest.mark.parametrize("source,expected", PAGES)
def test_pages(source, expected):
    assert Page(source or "").text() == expected


def test_column(spark):
    rows = spark.createDataFrame([(1, s, "x") for s, _ in PAGES], "page_id long, html string, text string")
    assert [r.t for r in rows.select(main_text(rows.html).alias("t")).collect()] == [t for _, t in PAGES]
    assert rows.limit(0).select(main_text(rows.html)).count() == 0
