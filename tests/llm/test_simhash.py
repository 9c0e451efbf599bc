"""Fingerprints against a plain vote count, and the search against a comparison of all pairs."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from wardlake.llm import simhash

SCHEMA = "doc_id long, text string, run string, place string, fingerprint string"


def test_edited_texts_and_neighbours(spark):
    rng = random.Random(4)  # made-up prose, with odd rows

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(5, 12))) for _ in range(n))

    texts = [None, "", "\t ", "one", "é" * 9, *[prose(n) for n in (4, 40, 400, 20_000) for _ in range(5)]]
    rows = [(3 * k - 7, t, "x", None, "y") for k, t in enumerate(texts)] + [(None, texts[8], None, None, None), (-7, "again", None, None, None), (2, texts[3], "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.doc_id: r for r in simhash.compare_with_edited(docs).collect()}
    assert simhash.compare_with_edited(docs).count() == len(rows)
    assert simhash.compare_with_edited(docs.limit(0)).count() == 0
    order = [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None and doc_id > 2]
    order = sorted(order) + [(None, texts[8])]
    for (doc_id, text), (next_id, after) in zip(order[:-1], order[1:], strict=True):
        cut = len(text) - len(text) // 4
        assert found[doc_id].edited_sha256 == hashlib.sha256((text[:cut] + after[: len(text) // 4]).encode()).hexdigest()
        a, b = (int(found[k].fingerprint, 16) for k in (doc_id, next_id))
        assert found[doc_id].near_next == 1 - (a ^ b).bit_count() / 128
        if len(text) > 1000:
            assert found[doc_id].near_edited > 0.65 > found[doc_id].near_next or text == after


def test_votes_equal_a_plain_count(spark):
    text = " ".join(f"w{k * 7919 % 100_003}" + "x" * (k % 20) for k in range(9000))  # more than one part of words
    got = simhash.fingerprint_texts(spark.createDataFrame([(1, text, "")], "k int, a string, b string"), ["k"], "a", "b").first()
    words = spark.createDataFrame([(w,) for w in set(re.split(" ", text))], "w string").select("w", F.xxhash64("w"), F.xxhash64("w", F.lit(1))).collect()
    halves = []
    for half in (1, 2):
        votes = [sum(min(len(r[0]), 15) * (1 if r[half] >> b & 1 else -1) for r in words) for b in range(64)]
        halves.append(sum((v > 0) << b for b, v in enumerate(votes)))
    assert got.fingerprint0 == f"{halves[0]:016x}{halves[1]:016x}" and got.fingerprint1 == "0" * 32


def test_search_finds_all_within_the_radius(spark):
    rng, prints = random.Random(2), set()
    while len(prints) < 250:
        base = rng.getrandbits(128)
        for _ in range(6):
            prints.add(base)
            base ^= 1 << rng.randrange(128) | 1 << rng.randrange(128)
    prints = sorted(prints)
    frame = spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string")
    for radius, spare in ((3, 0), (4, 1), (0, 0)):
        want = sorted((f"{a:032x}", f"{b:032x}") for a in prints for b in prints if (a ^ b).bit_count() <= radius)
        assert sorted(map(tuple, simhash.near_fingerprints(frame, frame, radius, spare).collect())) == want
