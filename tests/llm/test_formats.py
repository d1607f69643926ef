"""Operators on conversations, pages, vectors and pieces: exact round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from tablelens.llm import chat, html_text, pieces, topk, warc
from tablelens.sources.tables import read_table
from tablelens.workspace import fresh_folder


def test_events_fold_into_messages(spark):
    """A made-up log with streamed text, an edit, a regenerated answer and stray events."""
    log = [
        (1, 0, "delta", None, "lost", None), (1, 1, "message", "user", "hi", None), (1, 2, "message", "assistant", "he", None), (1, 3, "delta", None, "llo", None),
        (1, 4, "regenerate", None, "good", None), (1, 5, "delta", None, " day", None), (1, 6, "edit", None, "hi there", 0), (1, 7, "edit", None, "none", 9), (2, 0, None, None, None, None), (1, 8, "reaction", None, "thumbs up", 0),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string, target long")
    assert sorted(map(tuple, chat.fold_messages(events).collect())) == [(1, 0, "user", "hi there"), (1, 1, "assistant", "good day"), (2, 0, "", "")]


def test_marks_in_texts_survive(spark):
    """Made-up turns whose texts look like the template's marks."""
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s>", "[", "<", "", "[TURN]a[SAYS]b[/TURN]", "[\\INST]"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for t in texts for r in ("user", "assistant", "tool[SAYS]"))]
    messages = spark.createDataFrame(rows, "conv_id long, position int, role string, text string")
    formatted = chat.format_conversations(messages)
    read = formatted.select(chat.read_turns(chat.formatted_text()).alias("turns")).first()["turns"]
    assert [tuple(t) for t in read] == [(r[2], r[3]) for r in rows]


def test_archives_round_trip(spark):
    """Pages that hold whole records, broken ones, and the version line alone."""
    fake = "x WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\nz"
    pages = [(1, "u", fake), (2, None, "WARC/1.1\r\n"), (3, "a\r\nb", fake + "\r\n\r\n"), (4, "u", ""), (5, "u", None), (6, "v", fake), (7, "é", "é" * 3000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = fresh_folder(spark, "test-archives")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        warc.write_archives(table, path)
        got = {r["page_id"]: r for r in warc.stored_pages(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for page_id, _, page in pages:
        first.setdefault(page or "", page_id)
    assert len(got) == len(pages)
    for page_id, _, page in pages:
        data, row = (page or "").encode(), got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        again = first[page or ""] != page_id
        assert (row["record_type"], row["refers_to"]) == (("revisit", first[page or ""]) if again else ("response", None))
        assert row["html"] == (None if again else page or "")


def test_archives_split_anew_while_read(spark):
    """Splits differ between scans of one file when executors come or go."""
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "repeat(string(id), 50) AS html")
    path = fresh_folder(spark, "test-archives")
    warc.write_archives(pages.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
        read = warc.stored_pages(spark, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000b")
        got = {r["page_id"]: r["html"] for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {i: str(i) * 50 for i in range(200)}


def test_main_text():
    story = "The story of the house is one that has been told by many in the town and it is a long one. " * 3
    page = f"""<!doctype html><html><head><title>T</title></head><body><header>Site</header><nav><a href=/a>Home</a></nav>
    <div class="cookie-notice">We use cookies and the like for all of you</div><article><h1>Caf&eacute; &amp; bar</h1><p>{story}<p>Short
    one.<script>var t="</p>";</script></article><div id=comments><p>{story}</div><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == f"Café & bar {story.strip()} Short one."
    plain = f"<div><p>{story}</p><p>Open end.</p></div><ul><li><a href=x>Link one</a><li><a href=y>Link two</a></ul>"
    assert html_text.main_text(plain) == f"{story.strip()} Open end."
    assert html_text.main_text("") == html_text.main_text("<p") == html_text.main_text("<nav>x") == ""


STORY = "The story of the house is one that has been told by many in the town and it is a long one. " * 3


@pytest.mark.parametrize("region", ['article class="post category-social"', 'main class="has-sidebar"', 'article class="hidden md:block"', 'div class="content no-comments"', "div id=content-sidebar-wrap"])
def test_main_text_of_regions_with_compound_names(region):
    aside = "".join(f"<div class='{name}'><p>{STORY}</div>" for name in ("sidebar", "x social-share", "commentList", "related-posts"))
    assert html_text.main_text(f"<{region}><p>{STORY}</p>{aside}</{region.split()[0]}>") == STORY.strip()


@pytest.mark.parametrize("element", ["<svg-icon name=x></svg-icon>", "<button-group>", "<template-x/>", "<nav-item>", '<svg viewBox="0 > 1" />', "<svg/>", "<svg><path/></svg>", "<svg class=a><title>Icon</title></svg>"])
def test_main_text_goes_on_after_custom_and_empty_elements(element):
    assert html_text.main_text(f"<article><p>{STORY}</p>{element}<p>{STORY}</p></article>") == f"{STORY}{STORY}".strip()


def test_main_text_keeps_links_of_an_article():
    linked = f"<h1><a href=/x>The title</a></h1><p>By us.<p><a href=/y>{STORY}</a><p>{STORY}<ul><li><a href=/1>Source one</a><li>and<li><a href=/2>Source two</a></ul>"
    assert html_text.main_text(f"<article>{linked}</article>") == f"The title By us. {STORY}{STORY}Source one and Source two"


@pytest.mark.parametrize(
    "text",
    [
        "Stary dom przy rynku pamięta jeszcze czasy, gdy każdego ranka przyjeżdżali tutaj kupcy z dalekich miast.",
        "Старый дом у площади помнит времена, когда каждое утро сюда приезжали купцы из далёких городов.",
        "广场旁边的老房子还记得从前的日子，那时每天清晨都有商人从遥远的城市来到这里。",
        "for row in table: total[row.key] = total.get(row.key, 0) + row.value; print(total[row.key], row.key)",
    ],
)
def test_main_text_without_known_stop_words(text):
    links = "<ul><li><a href=x>Link one</a><li><a href=y>Link two</a></ul>"
    assert html_text.main_text(f"{links}<div><p>{text}<p>{text}</div>{links}") == f"{text} {text}"
    assert html_text.main_text(f"{links}<p>{STORY}<pre>{text}</pre><p>{STORY}{links}") == f"{STORY}{text} {STORY.strip()}"


def test_main_text_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<article>a<br>b", None)], "page_id long, html string, text string")
    assert sorted(map(tuple, html_text.extract_text(pages).collect())) == [(1, None, ""), (2, "<article>a<br>b", "a b")]


@pytest.mark.parametrize("rows", [0, 3, 300])
def test_nearest_vectors(spark, rows):
    random.seed(rows)
    vectors = [(i, [random.randint(-9, 9) for _ in range(6)]) for i in range(rows)] + [(1000 + i, [1, 2, 3]) for i in range(rows // 2)]
    table = spark.createDataFrame(vectors + [(-1, None), (-2, [1, None])], "vec_id long, vector array<long>")
    full = {i: np.array(v + [0] * (6 - len(v))) for i, v in vectors}
    want = []
    for query in (i for i in full if i % 5 == 0):
        best = sorted((-int(v @ full[query]), i) for i, v in full.items() if i != query)[:4]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_inner_products(table.where("vec_id % 5 = 0"), table, k=4).collect())) == sorted(want)


def test_pieces_equal_the_library(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    random.seed(3)
    parts = ["a", "the", "in", " ", "  ", "\n", "\t", "▁", "é", "中", "𝄞", "...", "aaaa", "<s>", "<0x41>", "\0", "ing", "00", "\r\n", " the"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(500)] + ["a" * 3000, " " * 300, None, ""]
    texts += [r["text"] for r in read_table(spark, small_dir, "documents").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, piece_ids string")
    read = pieces.decode(pieces.encode(docs, path), path).collect()
    assert len(read) == len(texts)
    for row in read:
        want = library.encode(row["text"] or "")
        assert row["piece_ids"] == want and row["decoded"] == library.decode(want)
    once = pieces.round_trip(docs.withColumnRenamed("text", "a.b"), path, text="a.b").select("doc_id", "piece_ids", "decoded").collect()
    assert sorted(map(tuple, once)) == sorted((r["doc_id"], r["piece_ids"], r["decoded"]) for r in read)
