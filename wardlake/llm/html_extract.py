"""Main text of web pages by wrapper induction: pages of one host share a template.

Every page becomes a small tree of its block elements. Paragraphs, headings and list items of one parent
are one node for each kind; containers stay apart, so that a menu and a story in plain ``div`` elements do.
Trees of one host are aligned with its most common tree by simple tree matching (the largest
order-preserving match of equal nodes). An aligned node whose text is the same on all of the host's
pages is template; a varying one is a slot. Content is what varies and is not part of a menu, header,
footer, sidebar, notice, advert, form or reader comments, as told by element names, roles and class names;
of a page with an ``article`` or ``main`` element, only what lies in it.

Statistics are summed per host and tree before they meet, and a host's different trees are aligned in
parallel, so a host with a third of all pages holds up no task.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.store import keep_table

#: Elements whose siblings are nodes of their own, up to so many of a kind; further ones share the last.
APART = frozenset("div section ul ol dl table form header footer nav aside".split())
MOST_APART = 12
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset("""html head title body main article section div header footer nav aside form p h1 h2 h3 h4 h5 h6
    ul ol li dl dt dd table tr td th blockquote pre figure figcaption address fieldset details summary button""".split())
BREAKS = frozenset(("br", "hr"))
#: Elements that end when the next of their kind, or for a paragraph any block, begins.
UNCLOSED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
CHROME = frozenset("head title nav footer aside form fieldset button".split())
#: Names of page furniture, and words that may stand beside them in a name such as ``site-footer``.
CHROME_NAMES = frozenset("""ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice alert menu nav
    navigation navbar breadcrumb breadcrumbs sidebar footer comment comments respond disqus share social related newsletter
    subscribe popup modal login search contentinfo complementary""".split())
BESIDE_NAMES = frozenset("""area bar block box button buttons bottom container form global inner left links list main page post posts
    primary right secondary section site slot top widget wrap wrapper""".split())
#: Elements that hold the page or its article whatever they are called.
FRAMES = frozenset("html body main article".split())


def _names_chrome(name: str) -> bool:
    """Whether a class, id or role names page furniture as a whole: ``cookie-notice`` does, ``no-sidebar`` does not."""
    words = set(re.findall(r"[^\W_]+", name.lower()))
    return not CHROME_NAMES.isdisjoint(words) and words <= CHROME_NAMES | BESIDE_NAMES


def _kind(name: str, attributes: str) -> str:
    """A node's kind: the element name, marked with ``!`` if a class, id or role names page furniture."""
    if attributes and name not in FRAMES:
        for values in NAMED.findall(attributes):
            if any(map(_names_chrome, "".join(values).split())):
                return name + "!"
    return name


def _unmark_frames(kinds: list[str], children: list[dict[str, int]], blocks: list[tuple[int, str]]) -> None:
    """Make plain ``div`` nodes of forms and marked elements around the page's article.

    Those hold an ``article`` or ``main`` element and at least half of the text outside menus, footers and
    the like; reader comments and teasers, which may be articles too, hold less.
    """
    if not any(kind == "form" or kind.endswith("!") for kind in kinds) or not {"article", "main"}.intersection(kinds):
        return
    size, holds = [0] * len(kinds), [kind in ("article", "main") for kind in kinds]
    for node, text in blocks:
        size[node] += len(text)
    for node in range(len(kinds) - 1, -1, -1):  # a node comes after the one that it lies in
        if kinds[node] in CHROME and kinds[node] != "form":
            size[node], holds[node] = 0, False
            continue
        size[node] += sum(size[k] for k in children[node].values())
        holds[node] = holds[node] or any(holds[k] for k in children[node].values())
    for node, kind in enumerate(kinds):
        if holds[node] and (kind == "form" or kind.endswith("!")) and 2 * size[node] >= size[0]:
            kinds[node] = "div"


def parse_page(source: str) -> tuple[str, list[tuple[int, str]]]:
    """The page's tree as text, ``depth:kind`` for each node, and its text blocks as (node, text)."""
    kinds, depths, children = ["root"], [0], [{}]
    stack, names = [0], ["root"]
    blocks: list[tuple[int, str]] = []
    held: list[str] = []
    seen: dict[tuple[int, str], int] = {}

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            blocks.append((stack[-1], text))
        held.clear()

    at = 0
    for token in TOKEN.finditer(source):
        if token.start() > at:
            held.append(source[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name in BREAKS:
            held.append(" ")
        if name not in BLOCKS:
            continue
        flush()
        if token[2]:
            if name in names:
                keep = len(names) - 1 - names[::-1].index(name)
                del stack[max(1, keep) :], names[max(1, keep) :]
            continue
        while names[-1] == "p" or names[-1] in UNCLOSED.get(name, ()):
            del stack[-1], names[-1]
        kind = _kind(name, token[4])
        own = children[stack[-1]]
        key = kind
        if name in APART:
            count = seen[stack[-1], kind] = min(MOST_APART, seen.get((stack[-1], kind), 0) + 1)
            key = f"{kind} {count}"
        if key not in own:
            own[key] = len(kinds)
            kinds.append(kind)
            depths.append(len(stack))
            children.append({})
        stack.append(own[key])
        names.append(name)
    held.append(source[at:])
    flush()
    _unmark_frames(kinds, children, blocks)
    order: list[int] = []
    pending = [0]
    while pending:
        node = pending.pop()
        order.append(node)
        pending += reversed(children[node].values())
    place = {node: k for k, node in enumerate(order)}
    return " ".join(f"{depths[n]}:{kinds[n]}" for n in order), [(place[n], text) for n, text in blocks]


def tree_nodes(shape: str) -> tuple[list[str], list[int], list[list[int]]]:
    """Kinds, parents and children of a tree written by ``parse_page``."""
    kinds, parents, children, path = [], [], [], []
    for k, node in enumerate(shape.split(" ")):
        depth, kind = node.split(":", 1)
        del path[int(depth) :]
        kinds.append(kind)
        parents.append(path[-1] if path else -1)
        children.append([])
        if path:
            children[path[-1]].append(k)
        path.append(k)
    return kinds, parents, children


def match_trees(one: str, other: str) -> dict[int, int]:
    """Simple tree matching: the nodes of ``one`` with their partners in ``other``."""
    if one == other:
        return {k: k for k in range(one.count(" ") + 1)}
    (kinds, _, below), (other_kinds, _, other_below) = tree_nodes(one), tree_nodes(other)

    def best(a: int, b: int) -> list[list[int]]:
        """Most nodes matched below ``a`` and ``b`` by their first children, for every number of them."""
        table = [[0] * (len(other_below[b]) + 1) for _ in range(len(below[a]) + 1)]
        for i, x in enumerate(below[a], 1):
            for j, y in enumerate(other_below[b], 1):
                table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + size.get((x, y), 0))
        return table

    pairs, size, found = [(0, 0)], {}, {}
    for a, b in pairs:  # the list grows by the pairs below each pair
        pairs.extend((x, y) for x in below[a] for y in other_below[b] if kinds[x] == other_kinds[y])
    for a, b in reversed(pairs):
        size[a, b] = 1 + best(a, b)[-1][-1]
    pending = [(0, 0)]
    while pending:
        a, b = pending.pop()
        found[a] = b
        table, i, j = best(a, b), len(below[a]), len(other_below[b])
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pending.append((below[a][i], other_below[b][j]))
    return found


def content_nodes(shape: str, texts: set[int], template: set[int]) -> list[int]:
    """Nodes of a tree that hold content, given those with text and those whose text is constant.

    Inside an article, constant text may be part of it: only what lies before its first or behind its last
    varying text goes, and headings stay. If all text is constant, the host's pages are copies of one page, and nothing tells template from content.
    """
    kinds, parents, _ = tree_nodes(shape)
    chrome, article = [False] * len(kinds), [False] * len(kinds)
    for k, kind in enumerate(kinds):
        up = parents[k]
        article[k] = kind in ("article", "main") or (up >= 0 and article[up])
        chrome[k] = (up >= 0 and chrome[up]) or kind in CHROME or kind.endswith("!") or (kind == "header" and not article[k])
    own = [k for k in range(len(kinds)) if not chrome[k]]
    own = [k for k in own if article[k]] or own
    varying = [k for k in own if k in texts and k not in template]
    if not varying:
        return own
    return [k for k in own if k not in template or (article[k] and (kinds[k] in HEADINGS or varying[0] < k < varying[-1]))]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees with the slot of each of their nodes: its partner in the host's most common tree, or -1."""
    for batch in batches:
        slots = []
        for shape, reference in zip(batch["shape"].to_pylist(), batch["reference"].to_pylist(), strict=True):
            partner = match_trees(shape, reference)
            slots.append([partner.get(k, -1) for k in range(shape.count(" ") + 1)])
        yield pa.RecordBatch.from_arrays([batch["host"], batch["shape"], batch["texts"], pa.array(slots, pa.list_(pa.int32()))],
                                         ["host", "shape", "texts", "slots"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees with the nodes that hold content."""
    for batch in batches:
        content = [content_nodes(shape, set(nodes), set(template)) for shape, nodes, template in zip(
            batch["shape"].to_pylist(), batch["nodes"].to_pylist(), batch["template"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["host"], batch["shape"], pa.array(content, pa.list_(pa.int32()))], ["host", "shape", "content"])


def find_wrappers(prints: DataFrame) -> DataFrame:
    """``host, shape, content``: the content nodes of every tree, from ``host, shape, prints`` of all pages."""
    per_node = (prints.select("host", "shape", F.explode_outer("prints").alias("p")).groupBy("host", "shape", F.col("p.node").alias("node"))
                .agg(F.count("*").alias("n"), F.min("p.print").alias("low"), F.max("p.print").alias("high")))
    text = F.when(F.col("node").isNotNull(), F.struct("node", "n", "low", "high"))
    trees = keep_table(per_node.groupBy("host", "shape").agg(F.max("n").alias("pages"), F.collect_list(text).alias("texts")), "page_trees")
    common = trees.groupBy("host").agg(F.min(F.struct((-F.col("pages")).alias("order"), "shape"))["shape"].alias("reference"))
    aligned = keep_table(trees.join(common, "host").repartition("host", "shape").mapInArrow(
        _align, "host string, shape string, texts array<struct<node:int,n:bigint,low:bigint,high:bigint>>, slots array<int>"), "aligned_trees")
    constant = (aligned.select("host", "slots", F.explode("texts").alias("t")).groupBy("host", F.get("slots", F.col("t.node")).alias("slot"))
                .agg(F.sum("t.n").alias("n"), F.min("t.low").alias("low"), F.max("t.high").alias("high"))
                .where((F.col("slot") >= 0) & (F.col("low") == F.col("high")) & (F.col("n") > 1))
                .groupBy("host").agg(F.collect_list("slot").alias("constant")))
    nodes = F.col("texts.node")
    template = F.filter(nodes, lambda n: F.array_contains(F.coalesce("constant", F.array().cast("array<int>")), F.get("slots", n)))
    return (aligned.join(constant, "host", "left").select("host", "shape", nodes.alias("nodes"), template.alias("template"))
            .repartition("host", "shape").mapInArrow(_choose, "host string, shape string, content array<int>"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page.

    Character references are decoded, white space in a block becomes one space, and blocks are joined by
    one space in page order. Null or empty html gives an empty text. Pages without a readable host count
    as one host. Repeated rows each get their text.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes, blocks, prints = [], [], []
            for source in batch.column(2):
                shape, found = parse_page(source.as_py() or "")
                sums: dict[int, int] = {}
                for node, text in found:
                    sums[node] = zlib.crc32(text.encode("utf-8", "replace"), sums.get(node, 0))
                shapes.append(shape)
                blocks.append([{"node": n, "text": t} for n, t in found])
                prints.append([{"node": n, "print": s} for n, s in sums.items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(shapes),
                 pa.array(blocks, pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))),
                 pa.array(prints, pa.list_(pa.struct([("node", pa.int32()), ("print", pa.int64())])))],
                ["page_id", "url", "shape", "blocks", "prints"])

    parsed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        parse, "page_id long, url string, shape string, blocks array<struct<node:int,text:string>>, prints array<struct<node:int,print:long>>")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    parsed = keep_table(parsed.withColumn("host", host), "parsed_pages")
    wrappers = keep_table(find_wrappers(parsed.select("host", "shape", "prints")), "page_wrappers")
    text = F.array_join(F.transform(F.filter("blocks", lambda b: F.array_contains("content", b["node"])), lambda b: b["text"]), " ")
    return (parsed.drop("prints").join(wrappers, ["host", "shape"]).select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
