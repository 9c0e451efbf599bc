"""Aligned tokens and pair counts against plain loops over the tokenizers' own output. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardlake.llm import pair_table, token_align

SCHEMA = "doc_id long, text string, n_a string, bucket string"


def plain(texts):
    """For each text: tokens of both kinds, links, and the groups' text."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side, b_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_side.encode_special_tokens = True
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    for text in texts:
        a, b = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_side.id_to_piece(i)]]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        cuts = sorted(set(a_ends) & set(b_ends))
        links, i, j = [], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = a_ends[i], b_ends[j]
            i, j = i + (x <= y), j + (y <= x)
        sides = [[",".join(str(i) for i, _ in g) for _, g in groupby(zip(ids, np.searchsorted(cuts, ends), strict=True), key=lambda p: p[1])]
                 for ids, ends in ((a, a_ends), (b, b_ends))]
        groups = ";".join(map("|".join, zip(*sides, strict=True)))
        yield len(a), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def test_alignment_equals_plain_loops(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeinorsté,.", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [None, "", " ", "  ", "a ", " a", "a  b\n\n c \t", "▁x", "<s> hi</s> <|endoftext|>", "\x00 a", "a　b    c", "日本語 テキスト 🙂",
             "don't  12,345 é  è", "word " * 3000, *[" ".join(rng.choices(words, k=60)) for _ in range(40)]]
    rows = [(k, t, "x", None) for k, t in enumerate(texts)] + [(20, texts[20], "x", None), (None, texts[21], "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = list(plain([r[1] for r in rows]))
    counts = Counter(pair for f in found for pair in set(f[3]))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    want = Counter((r[0], *f[:3], len(f[3]), sum(counts[p] == best[p[0]] for p in f[3]), sum(counts[p] for p in f[3]), f[4])
                   for r, f in zip(rows, found, strict=True))
    assert Counter(map(tuple, token_align.align_tokenizers(docs).collect())) == want
    assert Counter(map(tuple, token_align.align_tokenizers(docs, share_bytes=4000).collect())) == want
    assert token_align.align_tokenizers(docs.limit(0)).count() == 0


def test_hash_is_minimal_and_perfect():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 31, n)).astype(np.uint32)
        table = pair_table.PairTable({0: pair_table.build_hash(keys)}, 1)
        assert sorted(table.index(keys, np.zeros(len(keys), dtype=np.int64)).tolist()) == list(range(len(keys)))
