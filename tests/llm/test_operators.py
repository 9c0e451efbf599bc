"""Corpus operators against brute force, round trips and held-out labels. All texts are made up here."""

from __future__ import annotations

import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlake.llm import (
    exact_dedup,
    html_extract,
    line_rules,
    lm_score,
    ngram_join,
    packing,
    quality_model,
    source_mix,
    token_output,
    token_rollup,
    tokens,
    words,
)
from wardlake.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate string, node string, digest string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls in every column, blank and very long texts, copies, near-copies, repeated rows."""
    base, long = prose(1, 120), prose(2, 30_000)
    near = base.split()
    near[60] = "changed"
    texts = [None, "", " \t\n", "one two", "One  two", base, base.replace(" ", "  "), " ".join(near), base.upper(),
             long, "é ́x <|endoftext|> 12,3. a,, b!", "word " * 40, *[prose(k, 50 + k) for k in range(10, 60)]]
    found = [(k, t, "en" if k % 3 else None, None if k % 7 == 0 else f"s{k % 3}", None, "x", None, "y") for k, t in enumerate(texts)]
    return [*found, found[5], (None, base, None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append((-len(row[1] or ""), row[0] is None, row[0]))
    expected = Counter()
    for members in groups.values():
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        expected.update((m[2], best, len(members), m[2] == best) for m in members)
    got = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept")
    assert Counter(map(tuple, got.collect())) == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_fuse_filter_knows_its_keys():
    for size in (0, 1, 2, 100, 20_000):
        keys = words.mix(np.arange(size, dtype=np.uint64))
        built = exact_dedup.fuse_filter(keys)
        assert exact_dedup.may_contain(built, keys).all()
        other = words.mix(np.arange(10**6, 10**6 + 20_000, dtype=np.uint64))
        assert exact_dedup.may_contain(built, other).mean() < 0.02


def test_main_text(spark):
    page = ('<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>'
            '<article><h1>Caf&eacute; {0}</h1><p>First <b>bo</b>ld &amp; {0}<br>line<p>Second  &lt;x&gt;</article>'
            '<section id="comments"><p>Nice post</p></section><footer>(c)</footer><script>var a = "</p>";</script>')
    plain = "<body><div><p>Same words here</p></div><section><p>Story number {0}</p></section>"
    rows = [(k, f"https://a.example/{k}", page.format(k)) for k in range(3)] + [(k, f"https://b.example/{k}", plain.format(k)) for k in range(10, 17)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "https://c.example/", "no markup < at all")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {k: f"Café {k} First bold & {k} line Second <x>" for k in range(3)} | {k: f"Story number {k}" for k in range(10, 17)}
    expected |= {20: "", 21: "", 22: "no markup < at all"}
    assert got == {k: (t, len(t)) for k, t in expected.items()}


def page_texts(spark, pages):
    """Extracted texts of (url, html) pairs, in their order."""
    rows = spark.createDataFrame([(k, *page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_extract.extract_text(rows).orderBy("page_id").collect()]


def test_text_that_a_host_repeats_in_its_articles_is_template(spark):
    page = "<body><article><h1>Title {0}</h1><p>Story {0}</p><div><p>Written by our staff</p></div></article></body>"
    copy = "<body><article><h1>One title</h1><p>One story</p></article></body>"
    pages = [(f"https://a.example/{k}", page.format(k)) for k in range(6)] + [(f"https://b.example/{k}", copy) for k in range(6)]
    assert page_texts(spark, pages) == [f"Title {k} Story {k}" for k in range(6)] + ["One title One story"] * 6


def test_deeply_nested_pages(spark):
    pages = [("https://deep.example/1", "<div>" * 3000 + "Deep text"), ("https://deep.example/2", "<div>" * 2500 + "<p>Other text"),
             ("https://b.example/", "<article>Flat text</article>")]
    assert page_texts(spark, pages) == ["Deep text", "Other text", "Flat text"]


def test_trees_are_matched_in_order():
    one, other = "0:root 1:p 1:div 2:ul 2:p 1:table", "0:root 1:div 2:p 2:ul 3:li 1:p 1:table"
    assert html_extract.match_trees(one, other) in ({0: 0, 2: 1, 3: 3, 5: 6}, {0: 0, 2: 1, 4: 2, 5: 6})
    assert html_extract.match_trees(one, one) == {k: k for k in range(6)}


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><article class="post no-comments">{}</article>',
    '<body class="search"><main id="search">{}</main>',
    '<body><form id="aspnet"><nav>Home</nav><article>{}</article><footer>(c)</footer></form>',
    '<body><div class="page login"><article>{}</article></div><div class="site-footer">(c)</div>',
    '<body><article>{}</article><div id="comments"><article><p>Nice post</p></article></div>',
    '<body><div>{}</div><div id="comments"><article><p>Nice post</p></article></div>'])
def test_names_do_not_hide_the_article(spark, page):
    inside = '<h2 id="search-methods">Methods</h2><p>We looked at all of it.</p><section id="related-work"><p>Others did too.</p></section>'
    assert page_texts(spark, [("https://a.example/", page.format(inside))]) == ["Methods We looked at all of it. Others did too."]


def test_mix_meets_targets(spark, docs, rows, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(1 + id % 97 as int))").alias("text"),
                                    F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 5 != 0, "b").alias("source"))
    found = source_mix.mix_sources(many).cache()
    for r in found.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 97
    assert found.where("taken > 2 * size").isEmpty()
    assert sorted(map(str, found.collect())) == sorted(map(str, source_mix.mix_sources(many.repartition(5)).collect()))
    odd = source_mix.mix_sources(docs)
    assert Counter((r.doc_id, r["size"]) for r in odd.collect()) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    taken = source_mix.take_mix(docs)
    assert taken.columns == docs.columns
    assert source_mix.mix_sources(empty).count() == 0


def test_ids_equal_those_of_whole_texts():
    texts = ["", None, "  ", "Hello, World!!! 'tis don't x'", "a<|endoftext|>b <|startoftext|>, <|ENDOFTEXT|>", "É é́ é. STRASSE İstanbul",
             "a b c\x85d\x1ce", "foo''' 'sabc abc's. 123abc... x_y__ z--", "日本語 テスト。 العربية", "a" * 5000 + "!!!", "\x00 a\x00b."]
    own = Tokenizer.from_file(tokens.default_tokenizer())
    for part in (texts, texts[:4], texts[5:], texts[:1], []):
        found = [ids[a:b].tolist() for _, ids, offsets in tokens.encoded_slices(pa.array(part, pa.string()), tokens.default_tokenizer())
                 for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        assert found == [[*own.encode(t or "", add_special_tokens=False).ids, tokens.END_ID] for t in part]


def test_token_files_round_trip(spark, docs, rows):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_output.write_token_files(docs, path)
    own = Tokenizer.from_file(tokens.default_tokenizer())
    stored = token_output.read_token_files(spark, path).collect()
    expected = Counter((r[0], tuple([*own.encode(r[1] or "", add_special_tokens=False).ids, 1])) for r in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in stored) == expected
    at = 0
    for r in sorted(stored, key=lambda r: r.start):
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens
    sums = {r.start: r.ids_crc32 for r in token_output.token_checksums(token_output.read_token_files(spark, path)).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in stored}


@pytest.mark.parametrize("task_pieces", [packing.TASK_PIECES, 16])
def test_packing_places_every_token_once(docs, rows, empty, monkeypatch, task_pieces):
    monkeypatch.setattr(packing, "TASK_PIECES", task_pieces)  # the small one packs what several tasks leave once more
    placed = packing.pack_documents(docs).collect()
    own = Tokenizer.from_file(tokens.default_tokenizer())
    sizes = Counter((r[0], len(own.encode(r[1] or "", add_special_tokens=False).ids) + 1) for r in rows)
    assert sum(r.length for r in placed) == sum(size * n for (_, size), n in sizes.items())
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(bins) <= 1.05 * sum(r.length for r in placed) / 4096 + 1
    assert packing.pack_documents(empty).count() == 0


def test_line_counts_match_brute_force(docs, rows):
    def brute(text):
        found, seen, covered = WORD.findall(text), defaultdict(list), set()
        for k in range(len(found) - 4):
            seen[tuple(found[k : k + 5])].append(k)
        for places in seen.values():
            if len(places) > 1:
                covered.update(p + k for p in places for k in range(5))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    got = line_rules.judge_lines(docs).select("doc_id", "quality.*").collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter(
        (r[0], *brute(r[1] or "")) for r in rows)


def test_line_rules_judge(spark):
    good = "The river rose slowly over the night. By dawn the lower fields were under water."
    texts = [good, good + "\nHome | About | Login | Search", "A*** b### c$$$ d%%% e&&& f*** g### h$$$ i%%% j&&& k***",
             "BUY!! NOW!! THE!! BEST!! DEALS!! ARE!! HERE!! FOR!! YOU!! TODAY!! ONLY!!", "too short", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.quality for r in line_rules.judge_lines(rows).collect()}
    assert [got[k].kept for k in range(6)] == [True, True, False, False, False, False]
    assert got[1].clean_text == good
    assert line_rules.keep_good(rows).count() == 2


def test_shouting_counts_letters_of_all_scripts(spark):
    calm = ["Новый кабель USB лежит на столе рядом с лампой и старой книгой.", "Ο νέος νόμος GDPR ισχύει από σήμερα για όλες τις μικρές εταιρείες.",
            "يجب على كل شركة أن تتبع قواعد GDPR في جميع المكاتب.", "Das neue USB Kabel liegt heute neben der alten Lampe im Flur."]
    loud = ["НОВЫЙ КАБЕЛЬ ЛЕЖИТ НА СТОЛЕ РЯДОМ С ЛАМПОЙ И СТАРОЙ КНИГОЙ.", "THE NEW CABLE LIES ON THE TABLE NEXT TO THE LAMP."]
    rows = spark.createDataFrame(list(enumerate(calm + loud)), "doc_id long, text string")
    got = {r.doc_id: r.quality.kept for r in line_rules.judge_lines(rows).collect()}
    assert [got[k] for k in range(6)] == [True] * 4 + [False] * 2


def test_near_duplicates_match_brute_force(spark, docs, rows, empty):
    rng, texts = random.Random(3), {k: r[1] for k, r in enumerate(rows[:-3])}
    base = prose(99, 90).split()
    for k in range(100, 260):  # a group around one text, from near to far
        own = list(base)
        for _ in range(rng.randint(0, 9)):
            own[rng.randrange(90)] = f"edit{rng.random()}"
        texts[k] = " ".join(own)
    sets = {}
    for k, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    parent = {k: k for k in texts}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(frame).collect()}
    assert got == {k: (len(sets[k]), find(k)) for k in texts}
    assert ngram_join.near_duplicates(docs).count() == len(rows)
    assert ngram_join.near_duplicates(empty).count() == 0


def test_links_across_blocks():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 40, 30)).astype(np.int64) for _ in range(30)]
    links = np.array([[100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)) for b in sets] for a in sets])
    assert (ngram_join.link_sets(sets) == links).all()
    assert (ngram_join.link_sets(sets[:10], sets[10:]) == links[:10, 10:]).all()


def test_last_part_of_a_very_long_run_stays_tied():
    parts = [range(1, 100_002), range(100_002, 100_012)]
    rows = [pa.RecordBatch.from_arrays([pa.array([7] * len(p)), pa.array(p), pa.array([50] * len(p)), pa.array([3] * len(p))],
                                       ["gram", "node", "size", "need"]) for p in parts]
    found = [pair for batch in ngram_join._common(iter(rows)) for pair in zip(*[c.to_pylist() for c in batch.columns], strict=True)]
    assert found == [(1, node, ngram_join._TIED, 1) for node in range(2, 100_012)]


def test_components_of_a_hub_and_odd_pairs(spark):
    """One node that thousands are tied to, both as the smallest and as the largest of its group."""
    pairs = [(0, k) for k in range(1, 3000)] + [(9000, k) for k in range(4000, 7000)] + [(9001, 9001), (7500, 7501), (7501, 7500)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(3000), 0), **dict.fromkeys([*range(4000, 7000), 9000], 4000), 7500: 7500, 7501: 7500}


def test_components_of_a_chain(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)]
    got = dict(map(tuple, connected(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_quality_model_on_held_out_texts(spark):
    texts = [(k, prose(k, 60) if k % 2 else " ".join(w + "###" for w in prose(k, 60).split())) for k in range(400)]
    rows = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_model.score_quality(rows, quality_model.train(rows, labels)).collect()}
    assert sum(got[k].predicted == k % 2 for k in range(300, 400)) >= 98
    assert all(0 <= r.score <= 1 for r in got.values())


def test_target_texts_score_lower(spark, empty):
    rows = [(k, " ".join(random.Random(k).choices("sea ship wave sail".split() if k % 2 else "corn field plough seed".split(), k=50))) for k in range(60)]
    frame = spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in lm_score.cross_entropy_difference(frame, frame.where("doc_id % 2 = 1 and doc_id < 40")).collect()}
    assert max(got[k].score for k in range(1, 60, 2)) < min(got[k].score for k in range(0, 60, 2))
    assert (got[99].n_words, got[99].score) == (0, None)
    assert lm_score.cross_entropy_difference(empty, empty).count() == 0


def test_losses_match_brute_force_beyond_65536_words(spark):
    texts = [" ".join(f"w{(k * 700 + i * (1 + n % 2)) % 70_000}" for i in range(700)) for k in range(100) for n in range(10)]
    texts += ["rare w1 w2 rare rare", "w1", "W5 w6 w7"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    chosen = [k for k in range(len(texts)) if k % 5 == 0]
    got = {r.doc_id: r for r in lm_score.cross_entropy_difference(rows, rows.where("doc_id % 5 = 0")).collect()}
    apart = {r.doc_id: r for r in lm_score.cross_entropy_difference(rows, rows.where("doc_id % 5 = 0"), rows).collect()}
    seen = Counter(w for t in texts for w in t.lower().split())
    known = {w for w, n in seen.items() if n >= lm_score.MIN_COUNT}
    assert len(known) > 65_536
    read = [[w if w in known else None for w in t.lower().split()] for t in texts]
    for name, part in (("target_loss", chosen), ("background_loss", range(len(texts)))):
        single = Counter(w for k in part for w in read[k])
        pairs = Counter(p for k in part for p in zip(read[k], read[k][1:], strict=False))
        total = sum(single.values()) + len(known) + 1
        for k, text in enumerate(read):
            losses = [-np.log((single[text[0]] + 1) / total)]
            losses += [-np.log((pairs[v, w] + lm_score.BACKOFF * (single[w] + 1) / total) / (single[v] + lm_score.BACKOFF))
                       for v, w in zip(text, text[1:], strict=False)]
            assert got[k][name] == pytest.approx(np.mean(losses))
            assert apart[k][name] == pytest.approx(np.mean(losses))


def test_rollup_counts_every_batch_once(spark, docs, rows):
    ledger = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    counts = token_rollup.count_tokens(docs, "v1").cache()
    token_rollup.commit_batch(ledger, "load", token_rollup.signed_changes(new=counts))
    revised = counts.where("doc_id = 9")
    for _ in range(2):  # the second commit of the same batch changes nothing
        token_rollup.commit_batch(ledger, "fix", token_rollup.signed_changes(new=revised.withColumn("n_tokens", F.lit(5)), old=revised))
    token_rollup.commit_batch(ledger, "drop", token_rollup.signed_changes(old=counts.where("doc_id = 10")))
    expected = Counter()
    for r in counts.collect():
        if r.doc_id != 10:
            expected[r.source, r.lang] += 5 if r.doc_id == 9 else r.n_tokens
    assert {(r.source, r.lang): r.n_tokens for r in token_rollup.totals(spark, ledger).collect()} == expected


def test_rollup_follows_the_documents(spark, docs):
    """Totals after a delivery's changes equal a recount of all its documents."""
    ledger = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    columns = ["doc_id", "source", "lang", "text"]
    old = docs.select(*columns).where("doc_id % 5 <> 0 or doc_id is null").withColumn(
        "text", F.when(F.col("doc_id") % 3 == 0, F.lit("another text")).otherwise(F.col("text")))
    old = old.unionByName(spark.createDataFrame([(-1, "gone", None, "a b c"), (-1, "gone", None, "a b c")], old.schema))
    token_rollup.commit_batch(ledger, "first", token_rollup.signed_changes(new=token_rollup.count_tokens(old, "v1")))
    for _ in range(2):
        token_rollup.commit_batch(ledger, "second", token_rollup.changes_between(old, docs, "v1"))
    recount = token_rollup.signed_changes(new=token_rollup.count_tokens(docs, "v1"))
    assert {tuple(r) for r in token_rollup.totals(spark, ledger).collect()} == {tuple(r) for r in recount.collect()}
    assert token_rollup.changes_between(docs, docs, "v1").isEmpty()


def test_first_commit_of_a_batch_counts(spark):
    ledger = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    counts = spark.createDataFrame([(1, "s", "en", "v1", 10)], "doc_id long, source string, lang string, version string, n_tokens long")
    token_rollup.commit_batch(ledger, "nothing", token_rollup.signed_changes(new=counts.where("false")))
    token_rollup.commit_batch(ledger, "load", token_rollup.signed_changes(new=counts))
    for n in range(8):
        changed = token_rollup.signed_changes(new=counts.withColumn("n_tokens", F.lit(100 + n)))
        token_rollup.commit_batch(ledger, "load", changed)
        token_rollup.commit_batch(ledger, "nothing", changed)
    assert [(r.source, r.n_documents, r.n_tokens) for r in token_rollup.totals(spark, ledger).collect()] == [("s", 1, 10)]


def test_word_windows_of_odd_texts():
    column = pa.array(["a b c d e f", None, "A B C D E F", "a b", "b a", "  "])
    sets = [s.tolist() for s in words.shingle_sets(column)]
    assert [len(s) for s in sets] == [2, 0, 2, 1, 1, 0]
    assert sets[0] == sets[2] and sets[3] != sets[4]
