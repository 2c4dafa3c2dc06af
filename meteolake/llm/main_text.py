"""The main text of web pages, by wrapper induction.

Pages of one host share a layout. Their trees are aligned and merged into one template for the
host: nodes whose text stays the same from page to page belong to the layout, and the slot
with most of the text that varies holds the articles. A page's main text is what it has in
that slot. Menus, forms, adverts and the like are left out by their elements and class names."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.page_tree import PROSE, PageTree, Slot, aligned, count_nodes, from_text, merge, to_text, without_rare
from meteolake.llm.storage import stored
from meteolake.llm.text_arrays import slices

SLICE_BYTES = 4 << 20
HOSTS_AT_ONCE = 1000
TEMPLATE_NODES = 500
PARTS = 64
TEMPLATES = "host string, part int, template string"
EXTRACTED = "page_id long, url string, text string, n_chars long"


def join_templates(a: Slot, b: Slot) -> Slot:
    """Both merged. A template that grows too large loses its rarest nodes: on so few pages, text
    can't be told from layout, and counts as text."""
    merged, least = merge(a, b), 1
    while count_nodes(merged) > TEMPLATE_NODES and least < merged.pages:
        least *= 2
        merged = without_rare(merged, least)
    return merged


def _joined(host: str | None, part: int, templates: Iterator[str]) -> pd.DataFrame:
    merged = None
    for template in map(from_text, templates):
        merged = template if merged is None else join_templates(merged, template)
    return pd.DataFrame({"host": [host], "part": [part], "template": [to_text(merged)]})


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) from all `pages` (host, html); rows without a host or html are left out.

    Each task merges the pages that it reads, so that a host with many pages brings one small
    tree from each task; these are merged in two steps."""

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Slot] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(map(to_text, held.values()), pa.string())], ["host", "template"])

        for batch in batches:
            for host, html in zip(batch["host"], batch["html"]):
                host, page = host.as_py(), PageTree(html.as_py()).root
                held[host] = join_templates(held[host], page) if host in held else page
                if len(held) > HOSTS_AT_ONCE:
                    yield rows()
                    held.clear()
        yield rows()

    found = pages.select("host", "html").dropna().mapInArrow(induce, "host string, template string")
    found = found.withColumn("part", F.pmod(F.xxhash64("template"), F.lit(PARTS)).cast("int"))
    for part in (F.col("part"), F.lit(0)):
        groups = found.withColumn("part", part).groupBy("host", "part")
        found = groups.applyInPandas(lambda key, rows: _joined(*key, rows["template"]), TEMPLATES)
    return found.select("host", "template")


def _varying(slot: Slot) -> int:
    """The amount of text below a node that is not the same from page to page."""
    return (0 if slot.constant else slot.chars) + sum(map(_varying, slot.children))


def _amount(slot: Slot) -> int:
    return slot.chars + sum(map(_amount, slot.children))


def content_slot(root: Slot) -> Slot:
    """The node that holds the articles: the article element with most text, or else the main
    element; or else the deepest node with most of the text and its headings."""
    level, named = [root], {"article": [], "main": []}
    while level:
        for slot in level:
            named.get(slot.tag, []).append(slot)
        level = [c for slot in level for c in slot.children]
    for slots in named.values():
        slots = [s for s in slots if _amount(s)]
        if slots:
            return max(slots, key=lambda s: (_varying(s), _amount(s)))
    while True:
        largest = max(root.children, key=_varying, default=None)
        if largest is None or any(c.tag in PROSE for c in root.children) or 2 * _varying(largest) <= _varying(root):
            return root
        root = largest


@lru_cache(maxsize=256)
def _template(text: str) -> tuple[Slot, Slot]:
    template = from_text(text)
    return template, content_slot(template)


def main_text(html: str, template: str | None = None) -> str:
    """A page's blocks of main text, one to a line."""
    page = PageTree(html)
    own, match, content = page.root, {}, None
    if template is not None:
        root, content = _template(template)
        match = aligned(root, own)
    # A page without the host's content slot is judged by its own layout.
    start = next((s for s in _nodes(own) if content is not None and match.get(id(s)) is content), None) or content_slot(own)
    inside = {id(s) for s in _nodes(start)}
    blocks = [(slot, text) for slot, text in page.blocks if id(slot) in inside]

    def is_usual(slot: Slot) -> bool:
        """Whether most pages with this content slot have the node, with the same text."""
        known = match.get(id(slot))
        return known is not None and known.constant and known.text == slot.text and 2 * known.lead >= content.pages

    # Where all of the text is usual, the pages are copies of one article.
    copy = all(is_usual(slot) for slot, _ in blocks)
    return "\n".join(text for slot, text in blocks if copy or slot.tag in PROSE or slot is start or not is_usual(slot))


def _nodes(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from _nodes(child)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, url, text and n_chars, its characters.

    Blocks such as headings, paragraphs and list items are joined by line ends. Paragraphs,
    headings and list items of the article always stay; other nodes in it go if most pages of
    the host have the same text there, unless that is so for the whole article. A null or empty html, or one without main text, gives an
    empty text. A page whose url names no host is judged by its own layout alone."""
    pages = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    templates = stored(host_templates(pages), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", SLICE_BYTES):
            texts = [main_text(html or "", template) for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, EXTRACTED)
