"""The main text of web pages by composite text density.

A page is parsed into its block elements. Menus, forms, scripts and the like are dropped by
element name, and advertising, comments and other furniture by class or id. For each
remaining block the density is its characters per tag, lowered where much of it is link
text. The block whose children have the largest sum of densities holds the article. The
lowest density on the way from it up to the body is the threshold: other blocks at least
as dense belong to the text as well. A chosen block inside an ``article`` or ``main``
element stands for that element, and headings beside a chosen block come with it.

Odd input: a null or empty page, or one without visible text, gives an empty text; cut-off
markup counts up to where it ends; rows that repeat a page are all returned; other columns
than page_id, url and html are not read.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import table_scan

# Elements whose content is not text.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noframes", "xmp", "template"}
DROPPED = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog",
                 "object", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
          "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup"}
# An opening tag ends an open element of these without its closing tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
FURNITURE = re.compile(
    r"(?:^|\s|(?<!no)(?<!has)(?<!with)(?<!without)[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|"
    r"subscribe|sidebar|side-?bar|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer|masthead|"
    r"site-?header|page-?header|topbar|comments?|comment-?list|disqus|replies|respond|share|sharing|social|"
    r"related|recommended|tags|login|signup|search)(?:$|[\s_-])", re.I)
_ROLE = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_TAG = re.compile(r"""(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""")
_PLAIN_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)([^>]*)>")


class _Block:
    __slots__ = ("name", "parent", "children", "chars", "linked", "tags", "links", "density")

    def __init__(self, name: str, parent: _Block | None) -> None:
        self.name, self.parent, self.children = name, parent, []
        self.chars = self.linked = self.tags = self.links = 0
        self.density = 0.0
        if parent:
            parent.children.append(self)


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """("text" | "open" | "close", text or element name, attributes), in page order."""
    at, last, tag, lowered = 0, page.rfind(">"), _TAG, None
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            start = len(page)
        if start > at:
            yield "text", page[at:start], ""
        if start >= len(page) - 1:
            return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        head = page[start + 1]
        if head in "!?":
            end = page.find(">", start)
            at = end + 1 if end >= 0 else len(page)
            continue
        if not (head.isalpha() or head == "/"):
            yield "text", "<", ""
            at = start + 1
            continue
        if start > last:  # cut off inside a tag
            return
        found = tag.match(page, start + 1)
        if not found and tag is _TAG:  # a quote that never ends: from here on tags end at the next >
            tag = _PLAIN_TAG
            found = tag.match(page, start + 1)
        if not found:
            at = page.find(">", start) + 1 or len(page)
            continue
        name, at = found[2].lower(), found.end()
        yield ("close" if found[1] else "open"), name, found[3]
        if not found[1] and name in RAW:
            lowered = lowered or page.lower()
            if len(lowered) != len(page):  # letters whose lower case is longer
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), page)
            end = lowered.find(f"</{name}", at)
            at = end if end >= 0 else len(page)


def _is_furniture(name: str, attributes: str, inside_article: bool) -> bool:
    if name in DROPPED or name == "header" and not inside_article:
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    return bool(_HIDDEN.search(attributes)) or any(
        FURNITURE.search(value.strip("\"'")) for value in _ROLE.findall(attributes))


def _parse(page: str, spared: set[int]) -> tuple[_Block, list[tuple[_Block, list[str]]], dict[int, int], bool]:
    """The root of the blocks, the runs of text of each block in page order, the furniture that
    could be a wrapper (by number of its tag, with its characters), and whether an article or
    main element has text. Elements whose numbers are ``spared`` are no furniture."""
    root = _Block("body", None)
    block, runs = root, []
    opened: list[tuple[str, _Block]] = []  # element names and the block around each
    counts: dict[str, int] = {}  # open elements by name
    wrappers: dict[int, int] = {}
    within, in_article = None, False
    dropped = 0  # number of open elements when furniture began, from 1

    def close(down_to: int) -> None:
        nonlocal block, dropped
        while len(opened) > down_to:
            name, block = opened.pop()
            counts[name] -= 1
        if dropped > len(opened):
            dropped = 0

    for number, (kind, name, attributes) in enumerate(_tokens(page)):
        if kind == "text":
            if dropped:
                if within is not None:
                    wrappers[within] += len(name.strip())
            else:
                if not runs or runs[-1][0] is not block or runs[-1][1] is None:
                    runs.append((block, []))
                runs[-1][1].append(name)
                n = len(name) - name.count(" ") if name.isspace() else len(name)
                block.chars += n
                in_article |= bool((counts.get("article") or counts.get("main")) and not name.isspace())
                if counts.get("a"):
                    block.linked += n
        elif kind == "close":
            if counts.get(name):
                at = len(opened) - 1
                while opened[at][0] != name:
                    at -= 1
                close(at)
                if name in BLOCKS:
                    runs.append((block, []))
        elif name == "br" or name in VOID and name != "hr":
            if not dropped and runs:
                runs[-1][1].append(" ")
        else:
            ends = {"p"} if name in BLOCKS and counts.get("p") else CLOSES.get(name, ())
            for k in range(len(opened) - 1, -1, -1) if ends else ():
                if opened[k][0] in ends:
                    close(k)
                    break
                if opened[k][0] in BLOCKS:
                    break
            if name in VOID:
                continue
            opened.append((name, block))
            counts[name] = counts.get(name, 0) + 1
            if not dropped and number not in spared and _is_furniture(
                    name, attributes, bool(counts.get("article") or counts.get("main"))):
                dropped = len(opened)
                within = number if name == "form" or name not in DROPPED | {"header"} else None
                if within is not None:
                    wrappers[within] = 0
            if dropped:
                continue
            block.tags += 1
            block.links += name == "a"
            if name in BLOCKS and name not in ("html", "body"):
                block.tags -= 1
                block = _Block(name, block)
                runs.append((block, []))
    return root, runs, wrappers, in_article


def _measure(root: _Block) -> list[_Block]:
    """Sum up the counts of all blocks and set their densities; returns them in page order."""
    order, stack = [], [root]
    while stack:
        block = stack.pop()
        order.append(block)
        stack.extend(reversed(block.children))
    for block in reversed(order):
        if block.parent:
            block.parent.chars += block.chars
            block.parent.linked += block.linked
            block.parent.tags += block.tags + 1
            block.parent.links += block.links
    share = root.linked / max(1, root.chars)
    for b in order:
        if b.chars:
            tags, links, linked = max(1, b.tags), max(1, b.links), max(1, b.linked)
            base = math.log(b.chars / max(1, b.chars - b.linked) * b.linked + share * b.chars + math.e)
            b.density = b.chars / tags * max(0.0, math.log(max(1.0, b.chars * tags / (linked * links)), max(base, 1.0001)))
    return order


def _article_blocks(root: _Block) -> set[int]:
    """The blocks whose text is the article's."""
    order = _measure(root)
    sums = {id(b): sum(c.density for c in b.children) or b.density for b in order}
    best = max(order, key=lambda b: sums[id(b)])
    threshold, up = best.density, best
    while up.parent:
        up = up.parent
        threshold = min(threshold, up.density)

    def element(block: _Block) -> _Block:
        around = block
        while around and around.name not in ("article", "main"):
            around = around.parent
        return around or block

    chosen: set[int] = set()
    tops = [element(best)]
    if tops[0].name not in ("article", "main"):
        tops += [b for b in order if b.density >= threshold and b is not root and not b.children]
        parent = best.parent
        tops += [b for b in parent.children if b.name in HEADINGS] if parent else []
    while tops:
        block = tops.pop()
        if id(block) not in chosen:
            chosen.add(id(block))
            tops.extend(block.children)
    return chosen


def main_text(page: str | None) -> str:
    """The article's blocks, one per line, with character references decoded."""
    spared: set[int] = set()
    while True:
        root, runs, wrappers, in_article = _parse(page or "", spared)
        # A wrapper of the whole page can look like furniture by a class name, or be a form.
        largest = max(wrappers, key=wrappers.get, default=None)
        left = sum(len(part.strip()) for _, parts in runs for part in parts)
        if largest is None or in_article or 2 * wrappers[largest] <= left + sum(wrappers.values()):
            break
        spared.add(largest)
    if not root.children and not root.chars:
        return ""
    chosen = _article_blocks(root)
    lines = (" ".join(entities.unescape("".join(parts)).split()) for block, parts in runs if id(block) in chosen)
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                               pa.array([len(t) for t in texts], pa.int64())],
                              names=["page_id", "url", "text", "n_chars"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in characters, for every row of ``pages``."""
    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_articles(table_scan(spark, base_dir, "pages"))
