"""Inputs that once lost text or columns; keys and addresses are made up for the test."""

from __future__ import annotations

import base64

import pytest

import corpus_pipeline
from tablelens.llm import leaks, secrets, warc
from tablelens.workspace import fresh_folder


def element(tag, content):
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


NUMBER = element(2, b"\x01" * 40)
DSA = element(0x30, element(2, b"\x00") + NUMBER * 5)
PROTECTED = element(0x30, element(0x30, element(6, bytes.fromhex("2a864886f70d01050d")) + element(0x30, b"")) + element(4, b"\x07" * 96))
DIGEST = element(0x30, element(0x30, element(6, bytes.fromhex("608648016503040201"))) + element(4, b"\x07" * 32))


@pytest.mark.parametrize(("data", "is_key"), [(DSA, True), (PROTECTED, True), (DIGEST, False), (DSA[:-1], False)])
def test_kinds_of_private_keys(data, is_key):
    assert secrets.is_private_key(data) == is_key


def test_older_protected_keys_and_plain_words(spark):
    body = base64.encodebytes(b"\x81" * 128).decode()
    key = f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}-----END RSA PRIVATE KEY-----"
    texts = [f"a {key} b", "Reset the password: required fields", "password: hunter2hunter2 x", None]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    got = [r["text"] for r in secrets.redact_secrets(table).orderBy("id").collect()]
    assert got == ["a [secret] b", "Reset the password: required fields", "[secret] x", None]


def test_cut_passages_keep_clashing_columns(spark):
    phrase = "one two three four five six seven eight nine ten"
    rows = [(1, f"a {phrase} b", "d", "s", 5), (2, None, "d", "s", 5), (3, "clean", "d", "s", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _document string, spans string, `a.b` int")
    benchmark = spark.createDataFrame([("i", phrase)], "item_id string, text string")
    got = leaks.remove_leaks(table, benchmark)
    assert got.columns == table.columns
    assert sorted(map(tuple, got.collect())) == [(1, "a   b", "d", "s", 5), *rows[1:]]


def test_similar_documents_keep_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "k", 1), (2, text + " more", "k", 1), (None, "", "k", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _key string, `a.b` int")
    got = corpus_pipeline.keep_one_of_similar(spark, table, "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], rows[2]], key=str)


def test_archives_of_version_1_0(spark):
    records = "".join(f"WARC/1.{i % 2}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: 8\r\n\r\nWARC/1.{i}\r\n\r\n" for i in range(4))
    path = fresh_folder(spark, "test-archives")
    spark.createDataFrame([(records[:-4],)], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(path)
    got = warc.read_archives(spark, path)
    assert sorted((r["header"].split("\r\n")[0], r["block"]) for r in got.collect()) == [("WARC-Type: response", f"WARC/1.{i}") for i in range(4)]
