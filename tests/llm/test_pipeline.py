"""The whole pipeline on made-up documents with odd rows and columns named like its own."""

from __future__ import annotations

import random
from wardlake.llm import exact_dedup, html_extract

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, mix_words long, own_sha256 string, verdict string"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return ". ".join(" ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(12)) for _ in range(6)) + "."


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", f"s{(k or 0) % 3}", None, "q", 1, "o", None) for k, t in rows], SCHEMA)


def test_a_copy_without_an_id_goes(spark):
    kept = exact_dedup.drop_copies(documents(spark, [(1, "same text"), (None, "same\ttext"), (None, "other"), (2, "third")]))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "other"), (1, "same text"), (2, "third")]


def extracted(spark, pages):
    rows = [(k, "http://h.example/p", page) for k, page in enumerate(pages)]
    return [r.text for r in html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_template_in_plain_elements_is_learned(spark):
    page = "<body><div>Home News Contact</div><div>Story {0} tells {0} things</div><div>All rights reserved</div></body>"
    for n in (2, 4, 6):
        assert extracted(spark, [page.format(k) for k in range(n)]) == [f"Story {k} tells {k} things" for k in range(n)]


def test_constant_headings_of_articles_stay(spark):
    page = "<article><h1>Title {0}</h1><p>Text {0}</p><h2>Summary</h2><div>As always</div><p>More {0}</p></article>"
    for n in (4, 6):
        assert extracted(spark, [page.format(k) for k in range(n)])[1].count("Summary") == 1
