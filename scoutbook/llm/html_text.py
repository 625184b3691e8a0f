"""Main text of web pages by boosted trees over the nodes of the document.

Every element gets features such as its tag, words of its class and id, depth, text and link density
of its subtree, and its place among its siblings.  The trees tell how likely it is a part to leave out:
menu, header, footer, advert, notice, form, comments.  A decoder then picks the most
likely choice for the whole page in which everything inside a left-out part is left out too.
The trees are fitted to pages that this module composes from common building blocks.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoutbook.llm.boosting import BoostedTrees

#: Pages composed for fitting.
TRAINING_PAGES = 800

#: A quote opens a value only after "="; elsewhere it is part of a name.
TOKENS = re.compile(r"<!--.*?(?:-->|$)|<![^>]*(?:>|$)|<\?[^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*)(?:>|$)|[^<]+|<", re.S)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page, and those whose content is not markup.
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea button title".split())
RAW = frozenset("script style textarea title".split())
RAW_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|$)", re.I) for tag in RAW}
#: Elements that may stand in a page's head; anything else begins the body.
HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Start tags that end an open element of the same kind.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
#: Elements that stand on lines of their own; all others, unknown ones too, run on in their sentence.
BLOCKS = ENDS_P | HIDDEN | set("body caption col colgroup dd dt embed frame frameset input legend li link meta optgroup option param "
                               "source tbody td tfoot th thead tr track".split())
#: Tags told apart, and word parts of class, id and role that hint at a part's purpose.
TAGS = ("nav", "header", "footer", "aside", "form", "article", "main", "section", "div", "p", "ul", "table", "body")
HINTS = (r"nav|menu|breadcrumb|pagination|pager|toolbar|tabs", r"header|masthead|banner|topbar|branding", r"foot|copyright|legal|colophon",
         r"\bads?\b|\bads?[-_]|[-_]ads?\b|advert|sponsor|promo|taboola|outbrain", r"cookie|consent|notice|gdpr|popup|modal|alert|subscribe|newsletter|signup",
         r"comment|disqus|repl(?:y|ies)|discussion|respond", r"side|related|recommend|widget|share|social|trending|more-",
         r"article|content|post|entry|story|main|body|text|prose")
HINT_PATTERNS = tuple(re.compile(h, re.I) for h in HINTS)
FIELDS = frozenset(("input", "label", "select", "textarea"))
NO_TAG = (False,) * len(TAGS)
TAG_ROWS = {tag: tuple(t == tag for t in TAGS) for tag in TAGS}
NO_HINTS = (False,) * (len(HINTS) + 1)
#: Pages whose nodes are scored together.
PAGES = 64


class Node:
    __slots__ = ("tag", "marks", "parent", "children", "parts", "chars", "links", "count", "depth", "below", "above")

    def __init__(self, tag: str, marks: str, parent: Node | None):
        self.tag, self.marks, self.parent = tag, marks, parent
        self.children: list[Node] = []
        self.parts: list[str | Node] = []
        self.depth = parent.depth + 1 if parent else 0


class OpenElements:
    """The elements open at a place of the page, with counts that tell at once whether an end tag has one to end."""

    def __init__(self, root: Node):
        self.at = root
        self.blocks = [root]
        self.open_blocks: Counter[str] = Counter()
        self.open_inline: list[Counter[str]] = [Counter()]  # within each open block

    def enter(self, node: Node) -> None:
        self.at = node
        if node.tag in BLOCKS:
            self.blocks.append(node)
            self.open_blocks[node.tag] += 1
            self.open_inline.append(Counter())
        else:
            self.open_inline[-1][node.tag] += 1

    def leave(self, tag: str) -> None:
        """End the innermost open element of that tag and all that it holds."""
        while True:
            node = self.at
            if node.tag in BLOCKS:
                self.blocks.pop()
                self.open_blocks[node.tag] -= 1
                self.open_inline.pop()
            else:
                self.open_inline[-1][node.tag] -= 1
            self.at = node.parent
            if node.tag == tag:
                return

    def end(self, tag: str) -> None:
        """An end tag; it counts only if its element is open, and for inline ones in the same block."""
        if (self.open_blocks if tag in BLOCKS else self.open_inline[-1])[tag]:
            self.leave(tag)

    def make_room(self, tag: str) -> None:
        """End elements that a start tag ends without an end tag."""
        if self.blocks[-1].tag == "head" and tag not in HEAD:
            self.leave("head")
        ended = ENDS.get(tag, set()) | ({"p"} if tag in ENDS_P else set())
        if ended:
            block = self.blocks[-1]
            if block.tag == "p" and "p" not in ended:
                block = self.blocks[-2]
            if block.tag in ended:
                self.leave(block.tag)


def parse(page: str) -> list[Node]:
    """Elements of a page in page order, the root first; unclosed and misplaced tags are put right."""
    root = Node("body", "", None)
    nodes, here, position = [root], OpenElements(root), 0
    while position < len(page):
        found = TOKENS.match(page, position)
        position = found.end()
        closing, tag, rest = found.groups()
        if tag is None:
            text = found[0]
            if text[0] != "<" or text == "<":
                if here.at.tag == "head" and text.strip():
                    here.leave("head")
                here.at.parts.append(text)
            continue
        tag = tag.lower()
        if tag in ("html", "body"):
            if tag == "body":
                here.end("head")
            continue
        if closing:
            here.end(tag)
            continue
        here.make_room(tag)
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(rest)) if "=" in rest else ""
        node = Node(tag, marks, here.at)
        here.at.children.append(node)
        here.at.parts.append(node)
        nodes.append(node)
        if tag in RAW:
            end = RAW_ENDS[tag].search(page, position)
            position = end.end() if end else len(page)
        elif tag not in VOID and not rest.endswith("/"):
            here.enter(node)
    return nodes


def features(nodes: list[Node]) -> list[tuple[float, ...]]:
    """A row for every node, in the same order."""
    for node in reversed(nodes):  # children come after their parents
        chars = links = fields = paragraphs = widest = 0
        count = 1
        for child in node.children:
            chars += child.chars
            links += child.links
            count += child.count
            fields += child.tag in FIELDS
            paragraphs += child.tag == "p"
            if child.chars > widest:
                widest = child.chars
        if node.tag not in HIDDEN:
            chars += sum([len(p.strip()) for p in node.parts if type(p) is str])
        node.chars, node.links, node.count = chars, chars if node.tag == "a" else links, count
        node.below = fields, paragraphs, widest
    total = max(1, nodes[0].chars)
    rows, seen = [], 0
    for node in nodes:
        above = node.parent
        if above is None:
            node.above, siblings, widest = NO_HINTS, 1, node.chars
        else:
            node.above = _joined(above.above, _hints(above.marks), above.tag in ("article", "main"))
            siblings, widest = len(above.children), above.below[2]
        rows.append((*TAG_ROWS.get(node.tag, NO_TAG), *_hints(node.marks), *node.above, node.depth, node.chars,
                     node.links / max(1, node.chars), node.chars / node.count, node.chars / total, len(node.children), siblings,
                     widest / total, seen / total, node.below[1], node.below[0]))
        if not node.children:
            seen += node.chars
    return rows


@lru_cache(1 << 16)
def _joined(above: tuple[bool, ...], hints: tuple[bool, ...], article: bool) -> tuple[bool, ...]:
    """Hints of all elements that hold a node, and whether one is an article or main element."""
    return (*map(max, above, hints), above[-1] or article)


@lru_cache(1 << 16)
def _hints(marks: str) -> tuple[bool, ...]:
    return tuple(p.search(marks) is not None for p in HINT_PATTERNS) if marks else (False,) * len(HINTS)


def left_out(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Most likely choice of left-out nodes in which all that a left-out node holds is left out.

    odds: log odds of each node being left out.  Inline elements follow the block they stand in.
    """
    number = {id(n): k for k, n in enumerate(nodes)}
    above = [number.get(id(n.parent), 0) for n in nodes]
    blocks = np.array([n.tag in BLOCKS for n in nodes])
    drop = (-np.logaddexp(0, -odds) * blocks).tolist()
    keep = (-np.logaddexp(0, odds) * blocks).tolist()
    for k in range(len(nodes) - 1, 0, -1):
        drop[above[k]] += drop[k]
        keep[above[k]] += max(keep[k], drop[k])
    out = [False] * len(nodes)
    for k in range(1, len(nodes)):
        out[k] = out[above[k]] or nodes[k].tag in HIDDEN or drop[k] > keep[k]
    return out


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Text of each page's kept blocks in page order, parted by an empty line."""
    texts = []
    for i in range(0, len(pages), PAGES):
        parsed = [parse(page) for page in pages[i:i + PAGES]]
        odds = model.score(np.array([row for nodes in parsed for row in features(nodes)], float))
        ends = np.cumsum([len(nodes) for nodes in parsed])
        texts += [kept_text(nodes, left_out(nodes, o)) for nodes, o in zip(parsed, np.split(odds, ends[:-1]))]
    return texts


def kept_text(nodes: list[Node], out: list[bool]) -> str:
    gone = {id(n) for n, o in zip(nodes, out) if o}
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Node, int]] = [(nodes[0], 0)]
    while stack:
        node, k = stack.pop()
        block = node.tag in BLOCKS
        if k == 0 and block:
            blocks.append([])
        while k < len(node.parts) and type(node.parts[k]) is str:
            blocks[-1].append(node.parts[k])
            k += 1
        if k < len(node.parts):
            stack.append((node, k + 1))
            child = node.parts[k]
            if child.tag == "br":
                blocks[-1].append(" ")
            elif id(child) not in gone:
                stack.append((child, 0))
            elif child.tag in BLOCKS:
                blocks.append([])
        elif block:
            blocks.append([])
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks if b)
    return "\n\n".join(t for t in texts if t)


def training_page(pick: random.Random) -> str:
    """A made-up page; elements with the attribute data-out are parts to leave out."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(pick.choices("abcdefghilmnoprstuv", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high)))

    def block(tag: str, marks: list[str], body: str, out: bool = False) -> str:
        mark = f' {pick.choice(["class", "class", "id"])}="{pick.choice(marks)}"' if marks and pick.random() < 0.6 else ""
        return f"<{tag}{mark}{' data-out' if out else ''}>{body}</{tag}>"

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def paragraphs(low: int, high: int) -> str:
        def one() -> str:
            text = words(1, 8) if pick.random() < 0.25 else words(8, 120)
            if pick.random() < 0.2:
                text += f' <a href="/y">{words(1, 5)}</a> ' + words(0, 20)
            if pick.random() < 0.15:
                text = f"<b>{text}" + pick.choice(["</b>", "<br>"])
            return pick.choice(["<p>{}</p>"] * 12 + ["<p>{}", "<blockquote>{}</blockquote>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                                                    "<table><tr><td>{}</td></tr></table>", "<div>{}</div>", "<pre>{}</pre>"]).format(text)
        return "".join(one() for _ in range(pick.randint(low, high)))

    extras = [
        lambda: block("nav", ["menu", "main-nav", "navbar"], links(pick.randint(2, 12)), True),
        lambda: block("div", ["menu", "nav-bar", "breadcrumbs", "pagination"], links(pick.randint(2, 9)), True),
        lambda: block("header", ["site-header", "masthead", "top"], f"<h2>{words(1, 4)}</h2>" + links(pick.randint(0, 5)), True),
        lambda: block("aside", ["sidebar", "related", "widget"], f"<h3>{words(1, 3)}</h3>" + pick.choice([links(5), paragraphs(1, 3)]), True),
        lambda: f'<div class="{pick.choice(["ad", "ads", "advert", "ad-slot", "sponsored", "promo"])}" data-out>{words(2, 40)}</div>',
        lambda: f'<div class="{pick.choice(["cookie-notice", "consent", "notice", "newsletter", "popup", "alert"])}" data-out>'
                f'{pick.choice([words(3, 40), paragraphs(1, 2)])}</div>',
        lambda: f'<div class="{pick.choice(["sidebar", "related-posts", "share-buttons", "social", "widget"])}" data-out>'
                f'{pick.choice([links(4), words(2, 30), paragraphs(1, 3)])}</div>',
        lambda: block("form", ["search", "login", "contact"], f"<label>{words(1, 3)}</label><input><p>{words(1, 12)}</p>", True)]
    def comments() -> str:
        body = "".join(f'<div class="{pick.choice(["comment", "reply", "comment-body"])}"><p>{words(3, 60)}</p></div>' for _ in range(pick.randint(1, 6)))
        return f'<{(t := pick.choice(["div", "section"]))} {pick.choice(["id", "class"])}="{pick.choice(["comments", "disqus", "discussion", "comment-list"])}" data-out>{body}</{t}>'

    body = f"<h1>{words(2, 12)}</h1>" + paragraphs(*pick.choice([(1, 14), (1, 14), (0, 2)]))
    if pick.random() < 0.15:  # hardly any article, but it is all there is
        body = f"<h1>{words(1, 4)}</h1>" + pick.choice(["<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<p><b>{}</b></p>"]).format(words(1, 6))
    if pick.random() < 0.3:
        body += pick.choice(extras[3:] + [comments])() + paragraphs(0, 5)
    tag = pick.choice(["article"] * 4 + ["main", "main", "div", "div", "section"])
    body = block(tag, ["content", "post", "entry-content", "article-body", "story", "main"], body) if tag != "div" else (
        f'<div class="{pick.choice(["content", "post", "entry", "article-body", "story", "main-content"])}">{body}</div>')
    if pick.random() < 0.4:
        body = block(pick.choice(["div", "main"]), ["page", "wrapper", "container", "layout"], body)
    top = "".join(pick.choice(extras)() for _ in range(pick.randint(0, 4)))
    end = "".join(pick.choice([*extras, comments])() for _ in range(pick.randint(0, 3)))
    foot = block("footer", ["site-footer", "footer"], pick.choice([words(2, 40), links(4), paragraphs(1, 2)]), True) if pick.random() < 0.8 else (
        f'<div class="{pick.choice(["footer", "copyright", "legal"])}" data-out>{words(2, 30)}</div>')
    return f"<body>{top}{body}{end}{foot}"


def labelled_nodes(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a training page's blocks."""
    marked = re.findall(r"<[a-z][^>]*>", re.sub(r"<body>", "", page))
    nodes = parse(page.replace(" data-out", ""))
    out = [False, *(" data-out" in m for m in marked)]
    number = {id(n): k for k, n in enumerate(nodes)}
    for k in range(1, len(nodes)):
        out[k] = out[k] or out[number[id(nodes[k].parent)]]
    blocks = np.array([n.tag in BLOCKS for n in nodes])
    return np.array(features(nodes), float)[blocks], np.array(out, float)[blocks]


def fit_model(pages: int = TRAINING_PAGES, seed: int = 1) -> BoostedTrees:
    pick = random.Random(seed)
    rows, labels = zip(*[labelled_nodes(training_page(pick)) for _ in range(pages)])
    return BoostedTrees(trees=40).fit(np.concatenate(rows), np.concatenate(labels))


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text) with the main text of each page, empty where there is none.

    pages: page_id, url, html and any other columns, which are ignored; a null html is an empty page.
    White space inside a block becomes one space; blocks are parted by an empty line.
    """
    model = fit_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = main_texts([page or "" for page in batch.column(2).to_pylist()], model)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
