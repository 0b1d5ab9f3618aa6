"""Parts of articles that a few pages of a site share."""

from __future__ import annotations

from taxilake.llm import html_extraction


def test_a_table_on_two_of_many_pages_stays(spark):
    table = "<table><tr><td>Shared figures</td></tr></table>"
    rows = [(i, f"https://a.test/{i}", f"<div>Story {i}</div>{table if i < 2 else ''}<section>Frame</section>")
            for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(pages).collect()}
    assert found == {i: f"Story {i}" + (" Shared figures" if i < 2 else "") for i in range(30)}
