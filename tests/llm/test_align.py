"""Aligned tokens against comparing all token pairs, on made-up and stored texts."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from tablelens.llm import align, queries
from tablelens.sources.tables import read_table
from tests.conftest import data_root

TEXTS = [None, "", " ", "  two", "Hello world, hello!", "naïve 中文 \U0001f600\U0001f600", "<|endoftext|> <s></s> <0x41>", "has ▁ in it", "\t\n\r\n x", "a" * 3000, "Straße 1234567 ...", "the the the", "nul \0 byte", " " * 3000, "\n" * 300 + "x", "Hello world, hello!"]


def tokens(folder):
    """Ids and bytes of both tokenizers, read through the libraries' own offsets."""
    a_side = tokenizers.Tokenizer.from_file(os.path.join(folder, queries.BYTE_LEVEL_MODEL))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, queries.PIECE_MODEL))
    bytes_of = {c: b for c, b in align.byte_level_alphabet().items()}

    def read(text):
        whole = f" {text or ''}".encode()
        a = [(i, bytes(bytes_of[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = []
        for i in b_side.encode(text or ""):
            piece = b_side.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
        same = text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b)
        return (a, b) if same else ([], [])

    return read


def spans(side):
    at, out = 0, []
    for token, text in side:
        out.append((token, at, at + len(text)))
        at += len(text)
    return out


def brute_force(rows):
    read = tokens(os.environ["TOKENIZER_DIR"])
    docs, counts = [], Counter()
    for doc_id, text in rows:
        a, b = map(spans, read(text))
        links = [(x, y) for x, s, e in a for y, t, f in b[bisect_right(b, s, key=lambda token: token[2]) :][: e - s] if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        written = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts))
        docs.append((doc_id, len(a), len(b), len(cuts), links, sha256(written.encode()).hexdigest() if cuts else ""))
        counts.update(set(links))
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(d, a, b, g, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), digest) for d, a, b, g, links, digest in docs]


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("source", ["made up", "empty", "odd"])
@pytest.mark.parametrize("common", [align.COMMON_PAIRS, 3])
def test_alignment(spark, monkeypatch, tmp_path, source, common):
    monkeypatch.setattr(align.score_links, "__defaults__", (common,))
    if source == "odd":
        documents = read_table(spark, os.path.join(data_root(), "odd"), "documents").where("length(text) < 3000 OR text IS NULL")
    else:
        rows = [(None if i == 4 else i // 2, text, "row", 1) for i, text in enumerate(TEXTS)]
        documents = spark.createDataFrame(rows if source == "made up" else [], "doc_id long, text string, row string, a int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    want = brute_force([(r["doc_id"], r["text"]) for r in documents.collect()])
    assert ordered(queries.token_alignment(spark, str(tmp_path)).collect()) == ordered(want)
