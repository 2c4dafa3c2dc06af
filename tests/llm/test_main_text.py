"""Main texts of made-up pages whose article is known."""

from __future__ import annotations

from itertools import combinations

import pytest

from meteolake.llm.main_text import content_slot, extract_main_text, host_templates, main_text
from meteolake.llm.page_tree import PageTree, Slot, from_text, matching, matched_nodes, to_text

SCHEMA = "page_id long, url string, html string, template string"


def article_page(number: int, body: str) -> str:
    """A page with everything around its article that a site may have."""
    return (
        f"<!DOCTYPE html><html><head><title>T{number}</title><style>p{{margin:0}}</style><script>var t='</p>{number}';</script></head>"
        f"<body><header><h2>Site {number}</h2></header><nav><ul><li><a href='/'>Home {number}</a></ul></nav><!-- n --><div class='ad'>Buy {number}</div>"
        f"<main><article>{body}<form><label>Mail</label><input></form></article></main><aside>Other {number}</aside>"
        f"<div class=cookie-notice>Cookies</div><section id='comments'><article><p>I said {number}</p></article></section><footer>&copy; {number}"
    )


BODIES = {
    "<h1>A &amp; B</h1><p><b>First\n  line<br>goes on.<p>Second&nbsp;one</p>": "A & B\nFirst line goes on.\nSecond one",
    "<h1>List</h1><ul><li>one<li>two <i>too</i></ul><table><tr><td>1<td>2</table>": "List\none\ntwo too\n1\n2",
    "bare text<div>in a division</div>and after": "bare text\nin a division\nand after",
    "<p></p>": "",
    "<p>" + "long " * 200_000 + "</p>": ("long " * 200_000).strip(),
    "<div>" * 3000 + "deep": "deep",
    "<p>1 < 2 & 3 > 2 &#x6771;&eacute;</p>": "1 < 2 & 3 > 2 東é",
}


def test_everything_around_articles_goes(spark):
    bodies = list(BODIES) * 3  # copies of articles are articles, too
    rows = [(i, f"http://{'One' if i % 2 else 'one'}.example.org/{i}", article_page(i, b), "clash") for i, b in enumerate(bodies)]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (BODIES[b], len(BODIES[b])) for i, b in enumerate(bodies)}


def test_layout_is_learned_where_elements_say_nothing(spark):
    """Text that all pages of a host share is layout; here no element or class tells."""
    def page(i: int) -> str:
        words = " ".join(f"w{i * 31 + j}" for j in range(2 if i == 3 else 40))
        return f"<body><div class=top>All about stones</div><div class=text><h1>T{i}</h1><div class=hint>Read on every day</div><p>{words}</p></div><div class=tags>tag{i} and more</div>"

    rows = [(i, f"https://stones.example.org/{i}", page(i), "") for i in range(8)]
    found = {r.page_id: r.text.split("\n") for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(len(lines) == 2 and lines[0] == f"T{i}" and lines[1].startswith(f"w{i * 31}") for i, lines in found.items())


def test_odd_pages(spark):
    rows = [(1, None, "<p>no url</p>", ""), (2, "not a url", "<p>bad url</p>", ""), (3, "http://a.example.org", None, ""), (4, "http://a.example.org", "", ""),
            (None, "http://a.example.org", "plain text", ""), (6, "http://a.example.org", "<<p <>>", ""), (7, "http://b.example.org", "<p>twice", ""), (7, "http://b.example.org", "<p>twice", "")]
    found = sorted(((r.page_id or 0, r.text) for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert [f for f in found if f[0] != 6] == [(0, "plain text"), (1, "no url"), (2, "bad url"), (3, ""), (4, ""), (7, "twice"), (7, "twice")]
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_templates_do_not_depend_on_how_pages_are_spread(spark):
    rows = [("h" if i % 3 else "g", article_page(i, f"<h1>{i}</h1>")) for i in range(40)]
    pages = spark.createDataFrame(rows, "host string, html string")

    def counts(parts: int) -> dict:
        templates = {r.host: from_text(r.template) for r in host_templates(pages.repartition(parts)).collect()}
        return {host: (t.pages, t.chars, content_slot(t).label, content_slot(t).pages) for host, t in templates.items()}

    assert counts(1) == counts(7) and counts(1)["h"][2:] == ("article", 26)


def crossing_free_best(a: list[Slot], b: list[Slot]) -> int:
    best = 0
    for size in range(min(len(a), len(b)) + 1):
        for left in combinations(range(len(a)), size):
            for right in combinations(range(len(b)), size):
                if all(a[i].label == b[j].label for i, j in zip(left, right)):
                    best = max(best, sum(matched_nodes(a[i], b[j]) for i, j in zip(left, right)))
    return best


@pytest.mark.parametrize("a,b", [("xyz", "yxz"), ("xxyz", "xyzx"), ("abc", "def"), ("", "ab"), ("abcab", "bacba")])
def test_matching_is_the_best_without_crossings(a, b):
    trees = [[Slot(c, [Slot("k", [])] * (i % 3)) for i, c in enumerate(labels)] for labels in (a, b)]
    pairs = matching(*trees)
    assert pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs)
    assert sum(matched_nodes(trees[0][i], trees[1][j]) for i, j in pairs) == crossing_free_best(*trees)


def test_trees_survive_storage():
    tree = PageTree(article_page(1, "<p>text</p>")).root
    assert to_text(from_text(to_text(tree))) == to_text(tree)
    assert main_text(article_page(1, "<p>text</p>"), to_text(tree)) == "text"
