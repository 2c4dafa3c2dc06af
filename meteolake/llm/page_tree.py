"""Web pages as small trees of slots, and their alignment.

A slot stands for all siblings with the same tag and class words, so a page's tree is as large
as its layout is varied, however long its text. Trees are aligned by simple tree matching: of
two nodes' children, the pairs are taken that match most nodes in all without crossing."""

from __future__ import annotations

import json
import re
import zlib
from html.parser import HTMLParser

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())

# Elements that never hold an article's text, and class, id or role words that mark such parts.
NEVER_TEXT = set("script style title template noscript iframe object svg canvas audio video nav footer aside form button select textarea dialog menu".split())
SIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that end when a sibling of their kind begins, and where the search for one stops.
IMPLIED_END = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
DEEPEST = 60


class Slot:
    """A kind of node: on how many pages it occurs, how much text it holds there, and the text
    (as a checksum) that leads a running majority vote, with its lead."""

    __slots__ = ("label", "children", "pages", "chars", "text", "lead")

    def __init__(self, label: str, children: list[Slot], pages: int = 1, chars: int = 0, text: int = 0, lead: int = 1):
        self.label, self.children, self.pages, self.chars, self.text, self.lead = label, children, pages, chars, text, lead

    @property
    def tag(self) -> str:
        return self.label.split(".")[0]

    @property
    def constant(self) -> bool:
        """Whether most pages surely have the same text here."""
        return self.pages > 2 and 2 * self.lead >= self.pages

    def child(self, label: str) -> Slot:
        for slot in self.children:
            if slot.label == label:
                return slot
        self.children.append(Slot(label, []))
        return self.children[-1]

    def to_lists(self) -> list:
        return [self.label, [c.to_lists() for c in self.children], self.pages, self.chars, self.text, self.lead]


def to_text(slot: Slot) -> str:
    return json.dumps(slot.to_lists(), separators=(",", ":"))


def from_text(text: str) -> Slot:
    def build(label, children, *counts) -> Slot:
        return Slot(label, [build(*c) for c in children], *counts)

    return build(*json.loads(text))


class PageTree(HTMLParser):
    """Reads one page: `root` is its tree of slots, `blocks` are (slot, text) in page order.

    Character references are decoded and white space within a block becomes one space."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Slot("page", [])
        self.blocks: list[tuple[Slot, str]] = []
        self.open: list[tuple[str, Slot, bool]] = []  # tag, slot and whether its text is left out
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _inside(self) -> tuple[Slot, bool]:
        return self.open[-1][1:] if self.open else (self.root, False)

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            slot, _ = self._inside()
            slot.chars += len(text)
            slot.text = zlib.crc32(text.encode("utf-8", "surrogatepass"), slot.text)
            self.blocks.append((slot, text))

    def _close_to(self, position: int) -> None:
        if any(tag not in INLINE for tag, _, _ in self.open[position:]):
            self._end_block()
        del self.open[position:]

    def _close_nearest(self, ends: str, stops: str = "") -> None:
        ends, stops = ends.split(), stops.split()
        for position in range(len(self.open) - 1, -1, -1):
            tag = self.open[position][0]
            if tag in ends:
                return self._close_to(position)
            if tag in stops or not stops and tag not in INLINE:
                return None

    def _left_out(self, tag: str, attributes: dict[str, str | None]) -> bool:
        named = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
        side = tag in NEVER_TEXT or "hidden" in attributes or not SIDE_WORDS.isdisjoint(re.findall("[a-z]+", named.lower()))
        heading = tag == "header" or "header" in named.lower().split()
        return side or heading and not any(t in ("article", "main") for t, _, _ in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.words.append(" " if tag == "br" else "")
            if tag == "hr":
                self._end_block()
            return
        slot, left_out = self._inside()
        attributes = dict(attrs)
        if tag not in INLINE:
            self._close_nearest("p")
            if tag in IMPLIED_END:
                self._close_nearest(*IMPLIED_END[tag])
            self._end_block()
            slot, left_out = self._inside()
            if not left_out and len(self.open) < DEEPEST:
                kind = re.findall("[a-z]+", (attributes.get("class") or "").lower())
                slot = slot.child(".".join([tag, *kind])[:80])
        self.open.append((tag, slot, left_out or (tag not in ("html", "body") and self._left_out(tag, attributes))))

    def handle_endtag(self, tag: str) -> None:
        for position in range(len(self.open) - 1, -1, -1):
            if self.open[position][0] == tag:
                return self._close_to(position)
            if tag in INLINE and self.open[position][0] not in INLINE:
                return None

    def handle_data(self, data: str) -> None:
        if not self._inside()[1]:
            self.words.append(data)


def matching(a: list[Slot], b: list[Slot]) -> list[tuple[int, int]]:
    """The pairs of children that simple tree matching takes, as positions in both lists."""
    if [s.label for s in a] == [s.label for s in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    size = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            size[i, j] = matched_nodes(x, y)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size[i, j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def matched_nodes(a: Slot, b: Slot) -> int:
    """How many nodes of two trees match, their roots included; 0 if the roots differ."""
    if a.label != b.label:
        return 0
    return 1 + sum(matched_nodes(a.children[i], b.children[j]) for i, j in matching(a.children, b.children))


def merge(a: Slot, b: Slot) -> Slot:
    """One tree for the pages of both: matching nodes are joined, others are kept beside them."""
    children, done = [], 0
    pairs = dict(matching(a.children, b.children))
    for i, child in enumerate(a.children):
        if i in pairs:
            children += b.children[done : pairs[i]]
            done = pairs[i] + 1
            child = merge(child, b.children[pairs[i]])
        children.append(child)
    children += b.children[done:]
    if a.text == b.text:
        text, lead = a.text, a.lead + b.lead
    else:
        text, lead = (a.text, a.lead - b.lead) if a.lead >= b.lead else (b.text, b.lead - a.lead)
    return Slot(a.label, children, a.pages + b.pages, a.chars + b.chars, text, lead)


def without_rare(root: Slot, least: float) -> Slot:
    """The tree without nodes that occur on fewer than `least` pages."""
    kept = [without_rare(c, least) for c in root.children if c.pages >= least]
    return Slot(root.label, kept, root.pages, root.chars, root.text, root.lead)


def count_nodes(root: Slot) -> int:
    return 1 + sum(map(count_nodes, root.children))


def aligned(template: Slot, page: Slot) -> dict[int, Slot]:
    """The template's node for each node of the page that matches one, by `id`."""
    found = {id(page): template}
    for i, j in matching(template.children, page.children):
        found |= aligned(template.children[i], page.children[j])
    return found
