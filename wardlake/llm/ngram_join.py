"""Which texts are near-duplicates: a blocked sparse product of documents by word n-grams.

A document's set is its distinct five-word windows, letters A-Z in lower case. Documents with the same
set share one node, named by a 64-bit hash of the set. Two nodes link if their sets' Jaccard similarity
is at least ``PERCENT`` / 100. Sizes bound the work in three steps:

1. Order every set alike, frequent n-grams last. Two sets that link have at least ``need`` n-grams in
   common among their first ``head`` ones; both numbers follow from the set's size. Only heads are sent
   out, one row per n-gram, and the product of that incidence with itself counts common n-grams.
2. Pairs whose count stays below the need are discarded. Nodes with the same frequent n-gram are tied to
   its first node instead of to each other, so no group emits all its pairs.
3. What is still tied forms groups. A group's full sets meet in pairs of blocks, and matrix products of
   bounded size give exact overlaps; sets that are already connected are not compared again. A block pair
   returns a spanning forest of its links, from which the components follow. No group has more than
   ``MAX_BLOCKS`` blocks, so a set is sent out at most that often, and in a group of several blocks only its
   difference from the group's first set is sent: what is sent grows no faster than the texts.

The order only steers how much work there is: no link is lost if an n-gram's frequency is misjudged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.components import connected
from wardlake.llm.store import broadcast_if_small, join_spread, keep_table
from wardlake.llm.words import mix, shingle_sets

PERCENT = 75
#: An n-gram in more heads than this is frequent: it goes last, and its nodes are tied in a star.
FREQUENT = 64
#: An n-gram outside the heads is counted where so many texts of one batch have it.
OFTEN = 3
#: Most frequent n-grams that are put last (8 bytes each are sent to every task).
MAX_LAST = 1 << 20
#: Sets that are compared in one matrix product; a group with more of them is dealt over blocks.
BLOCK = 2048
#: Most blocks of a group. In a larger group the blocks grow, not the number of times that a set is sent.
MAX_BLOCKS = 8

_TIED = 1 << 30


def set_key(grams: np.ndarray) -> int:
    """64-bit name of a set of n-gram hashes; 0 for the empty set."""
    if not len(grams):
        return 0
    return int(mix(mix(grams.view(np.uint64)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def head_and_need(size: int) -> tuple[int, int]:
    """(n-grams to compare, how many of them a linked set shares at least) for a set of this size."""
    need = 1 + size // 20
    return min(size, size - -(-PERCENT * size // 100) + need), need


def _often_shared(tails: list[np.ndarray]) -> list[np.ndarray]:
    """Of each set's n-grams, those that at least ``OFTEN`` of these sets have."""
    grams = np.concatenate([*tails, np.empty(0, np.int32)])
    _, place, count = np.unique(grams, return_inverse=True, return_counts=True)
    often = count[place] >= OFTEN
    cuts = np.cumsum([len(t) for t in tails])[:-1]
    return [part[keep] for part, keep in zip(np.split(grams, cuts), np.split(often, cuts), strict=True)] if tails else []


def _summaries(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, node, head``: the set's size, its key and n-grams that may be frequent, shortened.

    These are its smallest ones, and of the others those that several texts nearby share: a passage that
    many texts quote must be frequent as a whole, or its further n-grams take the place of the first.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, heads, tails = [], [], [], []
            seen: set[int] = set()
            for grams in shingle_sets(batch.column(1)):
                node, head = set_key(grams), head_and_need(len(grams))[0]
                short = (grams >> 32).astype(np.int32)
                sizes.append(len(grams))
                nodes.append(node)
                heads.append(short[:head])
                tails.append(short[:0] if node in seen else short[head:])
                seen.add(node)
            heads = [np.concatenate(both) for both in zip(heads, _often_shared(tails), strict=True)]
            offsets = np.cumsum([0] + [len(h) for h in heads], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*heads, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists],
                                             ["doc_id", "n_shingles", "node", "head"])

    return documents.mapInArrow(summarise, "doc_id long, n_shingles long, node long, head array<int>")


def _heads(documents: DataFrame, last: np.ndarray) -> DataFrame:
    """The incidence matrix of the sets' heads: ``gram, node, size, need``.

    In a batch, nodes with the same frequent n-gram are tied to the smallest one, which alone keeps its
    row for it. A tie is a made-up n-gram that only the two nodes have, with the need ``_TIED``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(last)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        behind = shared.value
        for batch in batches:
            seen: set[int] = set()
            parts: list[tuple[np.ndarray, int, int, int]] = []
            late: dict[int, list[int]] = {}
            for grams in shingle_sets(batch.column(0)):
                node = set_key(grams)
                if not node or node in seen:
                    continue
                seen.add(node)
                head, need = head_and_need(len(grams))
                first, rest = grams[:head], grams[:0]
                if len(behind):
                    short = (grams >> 32).astype(np.int32)
                    frequent = behind[np.minimum(np.searchsorted(behind, short), len(behind) - 1)] == short
                    first, spare = grams[~frequent][:head], head - need
                    rest = grams[frequent][: max(0, spare + 1 - len(first))]
                    need = max(1, len(first) - spare)
                for gram in rest.tolist():
                    late.setdefault(gram, []).append(node)
                parts.append((first, node, len(grams), need))
            anchors = [(gram, min(nodes)) for gram, nodes in late.items()]
            pairs = np.array(sorted({(min(nodes), node) for nodes in late.values() for node in nodes} - {(n, n) for n in seen}),
                             dtype=np.int64).reshape(-1, 2)
            made_up = mix(mix(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)).view(np.int64)
            parts += [(np.array([gram]), node, 0, _TIED) for gram, node in anchors]
            lengths = [len(p[0]) for p in parts]
            ties = [np.concatenate([made_up, made_up]), np.concatenate([pairs[:, 0], pairs[:, 1]]),
                    np.zeros(2 * len(pairs), np.int64), np.full(2 * len(pairs), _TIED)]
            columns = [np.concatenate([*[p[0] for p in parts], ties[0]])]
            columns += [np.concatenate([np.repeat(np.array([p[k] for p in parts], dtype=np.int64), lengths), ties[k]]) for k in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["gram", "node", "size", "need"])

    return documents.select("text").mapInArrow(emit, "gram long, node long, size long, need long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Whole runs of equal n-grams; a very long run comes in parts that all begin with its first row, marked as tied."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
        if not len(held[0]):
            continue
        cut = int(np.searchsorted(held[0], held[0][-1]))
        if cut:
            yield [c[:cut] for c in held]
            held = [c[cut:] for c in held]
        elif len(held[0]) > 100_000:
            yield held
            held = [*(c[:1] for c in held[:3]), np.full(1, _TIED)]
    if held is not None and len(held[0]):
        yield held


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes with the n-grams they share in these rows, sorted by n-gram and node."""
    for gram, node, size, need in _runs(batches):
        fresh = np.ones(len(gram), dtype=bool)
        fresh[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])
        gram, node, size, need = gram[fresh], node[fresh], size[fresh], need[fresh]
        again = np.zeros(len(gram) + 1, dtype=bool)
        again[1:-1] = gram[1:] == gram[:-1]
        several = again[1:] | again[:-1]
        gram, node, size, need = gram[several], node[several], size[several], need[several]
        if not len(gram):
            continue
        starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        lengths = np.diff(np.append(starts, len(gram)))
        run, found = np.repeat(np.arange(len(starts)), lengths), []
        star = (lengths > FREQUENT) | (np.maximum.reduceat(need, starts) >= _TIED)
        for step in range(1, int(lengths[~star].max(initial=1))):
            left = np.flatnonzero((run[step:] == run[:-step]) & ~star[run[step:]])
            right = left + step
            fits = 100 * np.minimum(size[left], size[right]) >= PERCENT * np.maximum(size[left], size[right])
            left, right = left[fits], right[fits]
            found.append((node[left], node[right], np.ones(len(left), np.int64), np.minimum(need[left], need[right])))
        tied = np.flatnonzero(star[run])
        tied = tied[tied != starts[run[tied]]]
        found.append((node[starts[run[tied]]], node[tied], np.full(len(tied), _TIED), np.ones(len(tied), np.int64)))
        a, b, common, least = (np.concatenate(c) for c in zip(*found, strict=True))
        if len(a):
            order = np.lexsort((b, a))
            a, b, common, least = a[order], b[order], common[order], least[order]
            first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(np.add.reduceat(common, first)),
                                              pa.array(np.minimum.reduceat(least, first))], ["a", "b", "common", "need"])


def tied_nodes(documents: DataFrame, last: np.ndarray) -> DataFrame:
    """Pairs ``a, b`` of nodes that may link, enough to connect all that do."""
    incidence = _heads(documents, last).repartition("gram").sortWithinPartitions("gram", "node")
    counted = incidence.mapInArrow(_common, "a long, b long, common long, need long")
    return (counted.groupBy("a", "b").agg(F.sum("common").alias("common"), F.min("need").alias("need"))
            .where("common >= need").select("a", "b"))


def link_sets(own: list[np.ndarray], other: list[np.ndarray] | None = None) -> np.ndarray:
    """Boolean matrix of links between the sets of one block, or of two, from exact overlaps."""
    sets = own + (other or [])
    lengths = np.array([len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    split, width = len(own), 2048
    overlap = np.zeros((split, len(sets) - split if other else split), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        begin, end = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), dtype=np.float32)
        part[row[begin:end], column[begin:end] - first] = 1
        overlap += part[:split] @ (part[split:] if other else part).T
    union = lengths[:split, None] + (lengths[split:] if other else lengths)[None, :] - overlap
    return 100 * overlap.astype(np.float64) >= PERCENT * union


def spanning_forest(links: np.ndarray, square: bool) -> list[tuple[int, int]]:
    """Enough (row, column) links to connect all rows and columns that the matrix connects."""
    rows_left, columns_left = np.ones(links.shape[0], dtype=bool), np.ones(links.shape[1], dtype=bool)
    forest = []
    for root in range(links.shape[0]):
        if not rows_left[root]:
            continue
        rows_left[root] = False
        if square:
            columns_left[root] = False
        stack = [root]
        while stack:
            row = stack.pop()
            for column in np.flatnonzero(links[row] & columns_left).tolist():
                columns_left[column] = False
                forest.append((row, column))
                if square:
                    rows_left[column] = False
                    stack.append(column)
                else:
                    for more in np.flatnonzero(links[:, column] & rows_left).tolist():
                        rows_left[more] = False
                        forest.append((more, column))
                        stack.append(more)
    return forest


def _connect(rows: list[tuple], first: np.ndarray | None) -> list[tuple[int, int]]:
    """Spanning links of one block pair, given as rows ``grp, low, high, side, node, grams, shared``."""
    split, square = sum(not r[3] for r in rows), rows[0][1] == rows[0][2]
    label, found = np.arange(len(rows)), []

    def link(left: np.ndarray, right: np.ndarray | None = None) -> None:
        if not len(left) or (right is not None and not len(right)):
            return
        sides = [[_whole_set(rows[k][5], rows[k][6], first) for k in side] for side in (left, right) if side is not None]
        for a, b in spanning_forest(link_sets(*sides), right is None):
            a, b = left[a], (left if right is None else right)[b]
            if label[a] != label[b]:
                found.append((rows[a][4], rows[b][4]))
                label[label == label[b]] = label[a]

    own, other = ([np.arange(k, min(k + BLOCK, end)) for k in range(begin, end, BLOCK)] for begin, end in ((0, split), (split, len(rows))))
    if square:
        for part in own:
            link(part)
    for left, right in combinations(own, 2) if square else product(own, other):
        names, count = np.unique(label[np.concatenate([left, right])], return_counts=True)
        if count.max() == 1:
            link(left, right)
            continue
        near_left, near_right = (label[side] == names[count.argmax()] for side in (left, right))
        link(left[~near_left], right)
        link(left[near_left], right[~near_right])
    return found


def _exact_links(batches: Iterator[pa.RecordBatch], firsts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Spanning links of every block pair; rows are sorted by group, block pair and side."""
    held: list[tuple] = []
    for batch in batches:
        found = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[0][:3] != row[:3]:
                found += _connect(held, firsts.get(held[0][0]))
                held = []
            held.append(row)
        if found:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["a", "b"], dtype="int64"), preserve_index=False)
    if held and (found := _connect(held, firsts.get(held[0][0]))):
        yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["a", "b"], dtype="int64"), preserve_index=False)


def _short_set(grams: np.ndarray, first: np.ndarray | None) -> tuple[bytes, bytes | None]:
    """A set as its n-grams outside ``first`` and one bit for each n-gram of ``first``."""
    if first is None:
        return grams.tobytes(), None
    return np.setdiff1d(grams, first, assume_unique=True).tobytes(), np.packbits(np.isin(first, grams, assume_unique=True)).tobytes()


def _whole_set(grams: bytes, shared: bytes | None, first: np.ndarray | None) -> np.ndarray:
    """The n-grams of a set that ``_short_set`` wrote, in any order."""
    own = np.frombuffer(grams, dtype=np.int64)
    if shared is None:
        return own
    return np.concatenate([own, first[np.unpackbits(np.frombuffer(shared, dtype=np.uint8), count=len(first)).astype(bool)]])


def _with_sets(documents: DataFrame, wanted: DataFrame, firsts: Broadcast | None = None) -> DataFrame:
    """``node, grp, blocks, grams, shared`` of the wanted documents; texts that are not the node's (a shared id) are left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = firsts.value if firsts else {}
        for batch in batches:
            sets = list(shingle_sets(batch.column(0)))
            own = np.array([set_key(g) for g in sets], dtype=np.int64) == batch.column(1).to_numpy()
            short = [_short_set(g, known.get(grp)) for g, grp in zip(sets, batch.column(2).to_pylist(), strict=True)]
            columns = [pa.array([s[k] for s in short], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], ["node", "grp", "blocks", "grams", "shared"]).filter(pa.array(own))

    return (documents.join(broadcast_if_small(wanted), F.col("doc_id") == F.col("wanted_id")).select("text", "node", "grp", "blocks")
            .mapInArrow(read, "node long, grp long, blocks int, grams binary, shared binary"))


def node_links(documents: DataFrame, nodes: DataFrame, ties: DataFrame) -> DataFrame:
    """Exact links ``a, b`` between nodes, enough to connect every component."""
    groups = connected(ties)
    sizes = groups.groupBy("component").agg(F.least(F.ceil(F.count("*") / BLOCK), F.lit(MAX_BLOCKS)).cast("int").alias("blocks"))
    one = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = keep_table(join_spread(groups, sizes, "component", "node").join(one, "node")
                        .select(F.col("doc_id").alias("wanted_id"), "node", F.col("component").alias("grp"), "blocks"), "tied_documents")
    large = wanted.where("blocks > 1 and node = grp")
    firsts = {} if large.isEmpty() else {r.grp: np.frombuffer(r.grams, dtype=np.int64) for r in _with_sets(documents, large).toLocalIterator()}
    known = documents.sparkSession.sparkContext.broadcast(firsts)
    sets = _with_sets(documents, wanted, known)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (sets.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("grp", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                     (F.col("block") > F.col("with")).alias("side"), "node", "grams", "shared"))
    keys = ["grp", "low", "high"]
    return (dealt.repartition(*keys).sortWithinPartitions(*keys, "side", "node")
            .mapInArrow(lambda batches: _exact_links(batches, known.value), "a long, b long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id that links lead to, the document itself included. A text with
    fewer than five words has its whole word sequence as its only n-gram; one without words (or null) has
    none and links with nothing. Rows that share an id are told apart by their text. A text that occurs
    only without an id links with nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summary = keep_table(_summaries(texts), "ngram_summaries")
    counts = summary.where("node <> 0").select(F.explode("head").alias("gram")).groupBy("gram").count().where(F.col("count") > FREQUENT)
    last = np.sort(np.array([r[0] for r in counts.orderBy(F.desc("count"), "gram").limit(MAX_LAST).toLocalIterator()], dtype=np.int32))
    nodes = summary.where("node <> 0").select("doc_id", "node")
    links = keep_table(node_links(texts, nodes, tied_nodes(texts, last)), "ngram_links")
    groups = connected(links)
    alone = nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    tied = alone.join(groups, "node")
    names = tied.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = join_spread(tied, names, "component", "node").select("node", "component_id")
    found = alone.join(by_node, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (join_spread(summary.where("node <> 0"), found, "node", "doc_id").select(*columns)
            .unionByName(summary.where("node = 0").withColumn("component_id", F.col("doc_id")).select(*columns)))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays.

    Repeated rows of a document that stays all stay; exact de-duplication comes first.
    """
    stays = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = near_duplicates(documents).groupBy("doc_id").agg(stays.alias("stays")).where(~F.col("stays")).select("doc_id")
    return documents.join(keep_table(dropped, "near_duplicates"), "doc_id", "left_anti").select(*documents.columns)
