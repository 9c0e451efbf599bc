"""Spelling variants against a comparison of all pairs. All words are made up here."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from wardlake.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long, key string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    partners = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, found in partners.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(partners[w]), counts.get(form[w])) for w, n in counts.items()}


def edited(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word) + 1), rng.choice("abé")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "abcdefghijklmnopqrstuvwxyzàé"])
def test_groups_equal_a_comparison_of_all_pairs(spark, letters):
    rng, counts = random.Random(len(letters)), {"a" * 7: 1, "a" * 8: 10, "a" * 9: 100, "a" * 10: 1000, "ab" * 40: 3, "ab" * 40 + "a": 3}
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(7, 12)))
        counts[word] = 10 ** rng.randrange(4)
        for _ in range(4):
            variant = edited(rng, word)
            if len(variant) >= 7:
                counts[variant], word = 10 ** rng.randrange(4), variant
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(counts)))


def test_words_of_odd_texts(spark):
    texts = [None, "", " \t", "Straßenbahn STRASSENBAHN ÉCOLESX écolesx short", "abcdefg1abcdefgh_abcdefg", "lettersß " * 5000]
    rows = [(k, t, "x", 1, None) for k, t in enumerate(texts)] + [(None, "abcdefgh", None, None, None), (3, texts[3], "x", 1, None)]
    counts = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{doc_id}:{word}".encode()) if doc_id is not None else 1
            word = word[: h % len(word)] + word[h % len(word) + 1 :] if h % 31 == 0 else word
            counts[word] += len(word) >= 7
    words = spelling.drop_letters(spelling.letter_runs(spark.createDataFrame(rows, SCHEMA)))
    assert {tuple(r) for r in spelling.count_words(words).collect()} == {(w, n) for w, n in counts.items() if n > 1}
    assert spelling.group_variants(spelling.count_words(words.limit(0))).count() == 0


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(1)
    for _ in range(300):
        at = sorted(rng.sample(range(12), rng.randint(3, 6)))
        grams = [(k, rng.randrange(50)) for k in at]
        pairs = [(a[1] + b[1]) for i, a in enumerate(grams) for b in grams[i + 1 :] if b[0] > a[0] + 1]
        first, second = spelling.choose_pivots(grams)
        assert second > first + 1 and dict(grams)[first] + dict(grams)[second] == min(pairs)
