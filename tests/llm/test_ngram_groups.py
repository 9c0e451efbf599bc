"""Which texts are compared in full when many of them quote the same passage."""

from __future__ import annotations

import random

import pyarrow as pa

from wardlake.llm import ngram_join
from wardlake.llm.words import shingle_sets


def test_a_quoted_passage_does_not_tie_texts_together(spark, monkeypatch):
    """200 texts with words of their own quote one passage; only the two that are alike are compared."""
    rng = random.Random(5)

    def words(n: int) -> str:
        return " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))

    passage = words(100)
    texts = [f"{words(60)} {passage}" for _ in range(200)]
    texts.append(texts[0] + " end")
    tied = []
    monkeypatch.setattr(ngram_join, "node_links", lambda documents, nodes, ties, real=ngram_join.node_links:
                        tied.append(ties.count()) or real(documents, nodes, ties))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(documents).collect()}
    assert found == {**{i: i for i in range(200)}, 200: 0}
    assert tied == [1]


def test_a_large_group_is_sent_out_a_bounded_number_of_times(spark, monkeypatch):
    """120 versions of one text in blocks of 8: same components as by all pairs, and few bytes for each version."""
    rng = random.Random(8)
    base, texts = [f"w{rng.randrange(10**9)}" for _ in range(200)], []
    for _ in range(120):
        own = list(base)
        for _ in range(rng.randint(1, 6)):
            own[rng.randrange(200)] = f"edit{rng.random()}"
        texts.append(" ".join(own))
    sets = list(shingle_sets(pa.array(texts)))
    expected = list(range(120))
    for a, b in ngram_join.spanning_forest(ngram_join.link_sets(sets), True):
        low, high = sorted((expected[a], expected[b]))
        expected = [low if e == high else e for e in expected]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes = spark.createDataFrame([(k, ngram_join.set_key(s)) for k, s in enumerate(sets)], "doc_id long, node long")
    first = min(ngram_join.set_key(s) for s in sets)
    ties = nodes.selectExpr(f"{first}L as a", "node as b")
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    sent = []
    monkeypatch.setattr(ngram_join, "keep_table", lambda df, name, real=ngram_join.keep_table: sent.append(real(df, name)) or sent[-1])
    links = ngram_join.node_links(documents, nodes, ties).collect()
    assert max(r.blocks for r in sent[0].collect()) == ngram_join.MAX_BLOCKS
    place = {ngram_join.set_key(s): k for k, s in enumerate(sets)}
    found = list(range(120))
    for a, b in links:
        low, high = sorted((found[place[a]], found[place[b]]))
        found = [low if f == high else f for f in found]
    assert found == expected
    size = [sum(map(len, ngram_join._short_set(s, sets[0]))) for s in sets]
    assert max(size) < max(s.nbytes for s in sets) / 2
