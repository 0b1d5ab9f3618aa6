"""Main text of awkward pages, made up for the test, and the style tree against a plain computation."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter, defaultdict

import pytest

from taxilake.llm import html_extraction as he


def text_of(html):
    return " ".join("".join(text if kept else " " for _, kept, text in he.page_runs(html)).split())


@pytest.mark.parametrize(("html", "text"), [
    ("<article class='post has-comments'><p>Story</p></article>", "Story"),
    ("<div class='content no-sidebar'><p>Story</p></div><div class='sidebar'>Links</div>", "Story"),
    ("<article><p>One</p><section id='share-prices'>Two</section></article>", "One Two"),
    ("<article>Text<div class='comment-list'><article class='comment'>I agree</article></div></article>", "Text"),
    ("<div id=site-footer>Imprint</div><div class=adSlot1>Buy</div><p>Text", "Text"),
    ("<form id='page'><div class='menu'>Home</div><h1>Title</h1><p>Text</p></form><form>Search</form>", "Title Text"),
    ("<header><h1>Title</h1></header><p>Text</p><header>Logo</header>", "Title Text"),
    ("<nav><h1>Site</h1></nav><p>Text</p><select><option>Choose</select>", "Text"),
    ("<table><tr><td>a<td>b<tr><td>c<table><tr><td>d</table>e</table><ul><li>f<li>g</ul>h", "a b c d e f g h"),
    ("a<b>b</b>c<br>d &amp;&#x41; <a href='x'>e</a>f<!-- no --></div>g", "abc d &A ef g"),
    ("", ""), ("<p>cut off <a href='", "cut off")])
def test_awkward_pages(html, text):
    assert text_of(html) == text


def test_fifty_thousand_open_cells_take_little_memory():
    html = "<table>" + "<tr><td>cell" * 50_000
    tracemalloc.start()
    assert text_of(html) == " ".join(["cell"] * 50_000)
    deep = "<div>" * 50_000 + "text" + "</div>" * 50_000
    assert text_of(deep) == "text"
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def entropy(values):
    counts = Counter(values)
    return sum(n / len(values) * math.log2(len(values) / n) for n in counts.values())


def test_tree_equals_a_plain_one(spark):
    pages = [("a.test", f"<nav>Home</nav><div class=x>Part {i % 3}</div><p>Story {i}</p>" + "<div>Rare</div>" * (i < 2)) for i in range(9)]
    pages += [("b.test", "<p>Same</p>")] * 3
    seen, sites = defaultdict(list), defaultdict(set)
    for host, html in pages:
        own = defaultdict(str)
        for path, _, text in he.page_runs(html):
            own[path] += text.strip()
        sites[host].add(html)
        for path, text in own.items():
            if text:
                seen[host, path].append((text, html))
    expected = {}
    for (host, path), rows in seen.items():
        whole = entropy([page for _, page in rows])
        on = len({page for _, page in rows})
        expected[host, path] = (on, on / len(sites[host]), entropy([text for text, _ in rows]) / whole if whole else 1.0)
    found = {(r.host, r.path): tuple(r)[2:] for r in he.style_tree(spark.createDataFrame(pages, "host string, html string")).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)


def test_small_sites_and_odd_rows(spark):
    table = "<table><tr><td>Shared figures</table>"
    rows = [(i, f"https://six.test/{i}", f"<div>Story {i}</div>{table if i < 2 else ''}<section>Frame</section>", "x", "y") for i in range(6)]
    rows += [(7, None, None, "x", "y"), (8, "no address", "", "x", "y"), (0, *rows[0][1:]), (None, "https://six.test/9", "<p>No id", "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")
    found = sorted(((r.page_id, r.text) for r in he.extract_main_text(pages).collect()), key=repr)
    story = {i: f"Story {i}" + " Shared figures" * (i < 2) for i in range(6)}
    assert found == sorted([*story.items(), (0, story[0]), (7, ""), (8, ""), (None, "No id")], key=repr)
    assert he.extract_main_text(pages.where("false")).count() == 0
