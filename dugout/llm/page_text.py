"""The main text of web pages by two passes over their blocks.

The first pass decides what it can: blocks in menus, footers, adverts and the
like are boilerplate, and so are blocks made of links; long blocks with many
common words are text. The second pass gives every other block the label of
its nearest decided neighbour within the same part of the page.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from dugout.llm.spot_signatures import ANCHORS

STOP_WORDS = frozenset(ANCHORS.split())
#: Blocks of at least this many characters are decided by their share of stop words.
LONG_CHARS = 70
STOP_DENSITY = 0.3
LINK_DENSITY = 0.5

MAIN = frozenset("article main".split())
ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
UNSEEN = frozenset("head script style noscript template iframe object svg canvas".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose end tag may be left out end where one of these starts, unless an element of SCOPE was opened in between.
_ENDED_BY = {
    "p": """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
        header hgroup hr li main menu nav ol p pre search section summary table ul""",
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "option": "option optgroup",
    "optgroup": "optgroup",
    "td": "td th tr tbody tfoot",
    "th": "td th tr tbody tfoot",
    "tr": "tr tbody tfoot",
    "caption": "colgroup thead tbody tfoot tr",
    "colgroup": "thead tbody tfoot tr",
    "thead": "tbody tfoot",
    "tbody": "tbody tfoot",
}
ENDS = {tag: frozenset(t for t, by in _ENDED_BY.items() if tag in by.split()) for tag in " ".join(_ENDED_BY.values()).split()}
SCOPE = frozenset(
    "article aside blockquote button center datalist details dialog dir dl fieldset figcaption figure footer form header hgroup main menu nav object ol pre search section select summary table template ul".split()
)
#: Links may hold tables with links of their own.
LINK_SCOPE = frozenset("caption object td template th".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())

#: What classes, ids and roles call boilerplate, and words that may stand beside it: ``share-bar``, but not ``share-price``.
ASIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer masthead menu nav navbar navigation newsletter
    notice notices popup promo related share sharing sidebar social sponsored subscribe toolbar widget""".split()
)
PLACE_NAMES = frozenset(
    """area bar block body bottom box button buttons column container content form global group header icons inner item items left links list main middle outer page panel
    primary right row secondary section site slot top unit wrapper""".split()
)


def names_boilerplate(names: str) -> bool:
    """Whether one of the names consists of words for boilerplate and for places only."""
    for name in names.lower().split():
        words = {w.rstrip("0123456789") for w in re.split("[-_]+", name)} - {""}
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | PLACE_NAMES:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects ``(part, text, characters in links, links)``; a part is a main region, boilerplate or the rest of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int]] = []
        #: Places in ``open`` by tag, and of all elements that end a search for one.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.scopes: list[int] = []
        self.link_scopes: list[int] = []
        self.blocks: list[tuple[str, int, str, int, int]] = []
        self.text: list[str] = []
        self.linked = self.links = self.regions = 0
        self.new_link = True

    def part(self) -> tuple[str, int]:
        return self.open[-1][1:] if self.open else ("page", 0)

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((*self.part(), text, self.linked, self.links))
        self.text, self.linked, self.links, self.new_link = [], 0, 0, True

    def cut(self, i: int) -> None:
        """Close the open element ``i`` and all that it holds."""
        while len(self.open) > i:
            tag, at = self.open.pop()[0], len(self.open)
            for places in (self.places[tag], self.scopes, self.link_scopes):
                if places and places[-1] == at:
                    places.pop()

    def end_implied(self, tag: str) -> None:
        """Close what the start of ``tag`` ends without an end tag."""
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.cut(len(self.open) - 1)
        if tag == "a":
            if (links := self.places["a"]) and links[-1] > (self.link_scopes or [-1])[-1]:
                at = links.pop()  # What the link holds stays open.
                self.open[at] = ("", *self.open[at][1:])
            return
        scope = (self.scopes or [-1])[-1]
        ended = [places[bisect(places, scope)] for t in ENDS.get(tag, ()) if (places := self.places[t]) and places[-1] > scope]
        if ended:
            self.cut(min(ended))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        self.end_implied(tag)
        if tag in EMPTY:
            return
        kind, region = self.part()
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag in UNSEEN or kind == "unseen":
            kind = "unseen"
        elif tag in MAIN:
            self.regions += 1
            kind, region = "main", self.regions
        elif tag in ASIDE or (tag == "header" and kind != "main") or (tag not in ("html", "body") and names_boilerplate(names)):
            kind = "aside"
        at = len(self.open)
        self.open.append((tag, kind, region))
        self.places[tag].append(at)
        if tag in SCOPE:
            self.scopes.append(at)
        if tag in LINK_SCOPE:
            self.link_scopes.append(at)
        self.new_link |= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self.places[tag]:
            self.cut(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.part()[0] != "unseen":
            self.text.append(data)
            if self.places["a"] and (size := len(data.strip())):
                self.linked += size
                self.links += self.new_link
                self.new_link = False


def _decided(kind: str, text: str, linked: int, links: int) -> bool | None:
    """True for text, False for boilerplate, None where the neighbours must tell."""
    if kind == "aside" or (linked > LINK_DENSITY * len(text) and (kind != "main" or links > 1)):
        return False
    words = text.lower().split()
    if len(text) >= LONG_CHARS and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
        return True
    return None


def main_text(html: str) -> str:
    """The article of a page: white space within a block is one space, and so is the gap between blocks."""
    parser = _Blocks()
    parser.feed(html)
    if not re.match(r"<!--[^>]*$", parser.rawdata):  # An unfinished comment would come out as text.
        parser.close()
    parser.flush()
    labels = [_decided(kind, *block) for kind, _, *block in parser.blocks]
    parts = [b[:2] for b in parser.blocks]
    near: list[list[tuple[int, bool]]] = [[] for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last: dict[tuple[str, int], int] = {}
        for i in order:
            if labels[i] is not None:
                last[parts[i]] = i
            elif parts[i] in last:
                near[i].append((abs(i - last[parts[i]]), not labels[last[parts[i]]]))
    # Ties go to text. Links alone can't tell what else is text: where nothing was decided to be, main regions
    # count as text, and so does the rest of a page that has no text in a main region.
    sure = {part for part, label in zip(parts, labels, strict=True) if label}
    open_kinds = {"main"} if any(kind == "main" and label is not False for (kind, _), label in zip(parts, labels, strict=True)) else {"main", "page"}
    kept = [not min(n)[1] if parts[i] in sure and n else parts[i][0] in open_kinds for i, n in enumerate(near)]
    return " ".join(b[2] for b, label, k in zip(parser.blocks, labels, kept, strict=True) if (k if label is None else label))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (columns ``page_id``, ``url``, ``html``).

    Null html gives an empty text. Repeated rows give repeated results.
    A block of several links and little else is a menu; within a main region, one that is a single link is text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
