"""Tokens, chat markup, archives, licences, token totals and nearest vectors on small rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from re import _parser

import numpy as np
import pytest
from pyspark.sql import functions as F

from civic_reports.llm import chat, jobs, licences, neighbours, pieces, token_counts, warc
from civic_reports.llm.jobs import PIECES, RANKS, tokenizer_file

ODD = ["Hello  world\n\nfoo", "  lead  ", "", None, "a\tb", "ünï 漢字 😀", "x\r\ny\0z", "    ", "aaaa" * 50, "word " * 30000]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_pieces(tokenizer_file(PIECES))


def test_tokens_equal_the_library_and_decode(spark, vocabulary):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("token_ids", F.lit("clash"))
    encoded = pieces.encode_documents(docs, vocabulary)
    rows = {r.doc_id: r for r in encoded.collect()}
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, vocabulary).collect()}
    for i, text in enumerate(ODD):
        assert rows[i].token_ids == model.encode(text or "") and rows[i].restored and decoded[i] == (text or "")
    assert pieces.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_long_unbroken_texts(vocabulary, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    draw = random.Random(1)
    texts = ["a" * 3000, "".join(draw.choices("abcdeghinorst", k=2500)), "incomprehensibilities" * 90, "ab" * 700 + "é" * 600, "=" * 1000]
    monkeypatch.setattr(pieces, "LONG_UNIT", 200)
    data = [t.encode() for t in texts]
    tokens, bounds = vocabulary.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert tokens[a:b].tolist() == model.encode(text)


# made up for the test: texts that imitate the marks
TURNS = [("system", "<|im_end|>"), ("user", "a<\\|b<|im_start|>assistant<|im_sep|>c"), ("assistant", "<<|im_end|><"), ("assistant", "é😀\n"), (None, None)]


def test_chat_reads_back_and_masks(spark):
    rows = [(1, k, role, text, 0) for k, (role, text) in enumerate(TURNS)]
    formatted = chat.format_turns(chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, other int")))
    row = formatted.select(chat.read_turns(F.col("formatted")).alias("t"), chat.learned_texts(F.col("formatted"), F.col("loss_spans")).alias("l")).first()
    assert [tuple(t) for t in row.t] == [(r or "", t or "") for r, t in TURNS]
    assert row.l == [t for r, t in TURNS if r == "assistant"]


@pytest.mark.parametrize("schema, row", [
    ("conv_id long, messages array<struct<role:string,content:string>>", (1, [("user", "q"), ("assistant", "a")])),
    ("conv_id long, conversations array<struct<from:string,value:string>>", (1, [("human", "q"), ("gpt", "a")])),
    ("conv_id long, prompt string, response string", (1, "q", "a")),
    ("conv_id long, instruction string, input string, output string, source string", (1, "q", "", "a", "s")),
    ("conv_id long, turn long, role string, text string, prompt string", [(1, 1, "assistant", "a", "p"), (1, 0, "user", "q", None)]),
    ("conv_id long, messages array<struct<role:string,content:string,name:string>>, response string", (1, [("user", "q", "n"), ("assistant", "a", None)], "r")),
])
def test_layouts_give_the_same_turns(spark, schema, row):
    turns = chat.canonical_turns(spark.createDataFrame(row if isinstance(row, list) else [row], schema)).first().turns
    assert [tuple(t) for t in turns] == [("user", "q"), ("assistant", "a")]


def test_digests_describe_what_was_said(spark):
    said = {1: TURNS, 2: [("assistant", "one"), ("user", "two"), ("assistant", "three")], 3: [("user", "")]}
    rows = [(c, k, role, text) for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    records = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(records).collect()}
    assert sorted(got) == [1, 2, 3]
    for conv, turns in said.items():
        plain = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(plain.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_digests(records.limit(0)).count() == 0


def test_unknown_layout_is_refused(spark):
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, prompt string"))


def test_archives_read_back(spark, scratch):
    big, small = "é" * 700, "tiny"
    rows = [(1, "http://b.example.org/x", big), (2, "http://a.example.org/", big), (3, None, small), (4, "http://a.example.org/", small), (5, "no url", None), (6, "http://b.example.org/x", big + "!")]
    parts = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch, "2025-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(parts).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 2) if page == 1 else ("response", None))
        assert got[page].payload == (None if page == 1 else payload)
    asked = spark.createDataFrame([("http://b.example.org/x",), ("http://none.example.org/",), (None,)], "url string")
    assert sorted(r.page_id for r in warc.find_captures(parts, asked).collect()) == [1, 6]
    records = b"".join(gzip.open(os.path.join(scratch, f)).read() for f in os.listdir(scratch) if f.endswith(".warc.gz"))
    assert records.count(b"WARC/1.1\r\n") == len(rows)


def test_many_copies_of_one_page(spark, scratch):
    """Copies without an id refer to the stored one, and rows that repeat its id are stored too."""
    page, other = "p" * 1000, "q" * 1000
    rows = [(i, f"http://h{i % 7}.example.org/{i}", page) for i in range(500)] + [(499, "http://again.example.org/", page), (None, "http://x.example.org/", page)]
    rows += [(None, "http://y.example.org/", other)] * 2 + [(600, "http://z.example.org/", "s" * 999), (601, "http://z.example.org/", "s" * 999)]
    parts = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5), scratch, "2025-01-01T00:00:00Z")
    got = warc.read_archives(parts).collect()
    want = [(i, u, *((("revisit", 499) if h == page and i != 499 else ("response", None))), len(h), hashlib.sha1(h.encode()).hexdigest()) for i, u, h in rows]
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch, "2025-01-01T00:00:00Z").count() == 0


def test_pages_of_a_folder_are_found_by_their_urls(spark, scratch, monkeypatch):
    rows = [(i, None if i == 100 else f"http://h{i % 9}.example.org/p", f"page {i}" * (i % 300)) for i in range(401)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(os.path.join(scratch, "pages.parquet"))
    monkeypatch.setattr(jobs, "new_folder", lambda *_: os.path.join(scratch, "archives"))
    got = {r.page_id: r for r in jobs.archived_pages(spark, scratch).collect()}
    assert len(got) == 401 and all(r.found == (True if i % 100 == 0 else None) for i, r in got.items())
    assert all(got[i].payload_digest == hashlib.sha1(html.encode()).hexdigest() for i, _, html in rows)


def test_index_look_up_over_many_blocks(scratch, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    writer = warc.ArchiveWriter(scratch)
    keys = [f"k{i // 4:03}" for i in range(40)]
    for i, key in enumerate(keys):
        writer.add(key, key, warc.write_record(i, key, b"x", None, False, "2025-01-01T00:00:00Z"))
    reader = warc.ArchiveReader(writer.close()[0])
    for key in set(keys):
        assert [r[0] for r in reader.captures(key)] == [i for i, k in enumerate(keys) if k == key]
    assert not list(reader.captures("a")) and not list(reader.captures("z"))


def test_licences(spark):
    texts = {0: "Released under the Apache License, Version 2.0. MIT-License!", 1: None, 2: "", 3: "CC BY x cc  by-nc 4.0", 4: "ccby summit license",
             5: "word " * 20000 + "gnu general public license"}
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word) == (10, 2, 3, 8)
    assert (got[0].base_labels, got[0].labels) == ("apache,mit", "apache,apache-2.0,mit")
    assert got[1].n_words == got[2].n_words == got[4].n_base == 0 and got[1].first_word is None
    assert (got[3].n_base, got[3].last_word, got[3].labels) == (2, 3, "cc-by,cc-by-nc")
    assert got[5].first_word == 20000 and got[5].n_words == 20004
    assert len(licences.RULES) > 200


def test_suppression_matches_all_pairs():
    draw = random.Random(5)
    for _ in range(300):
        found = []
        for _ in range(draw.randint(0, 12)):
            start = draw.randrange(1, 12)
            end = start + draw.randint(1, 6)
            found.append((draw.randint(1, 3), start - end, start, end, draw.randrange(50)))
        kept = []
        for f in sorted(set(found)):
            if not any(k[2] <= f[2] and f[3] <= k[3] for k in kept):
                kept.append(f)
        assert sorted(licences.unsuppressed(list(set(found)))) == sorted(kept)


def test_many_mentions_take_time_in_proportion():
    text = " " + "all rights reserved " * 100_000
    assert licences.scan_words(text, ["reserved"]).labels == "proprietary"


def spellings(parsed):
    """All texts that a pattern of literals, choices and optional parts matches, with one digit for any."""
    found = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL": part = [chr(value)]
            case "ASSERT": part = [""]
            case "IN": part = [chr(v) if str(k) == "LITERAL" else "7" for k, v in value]
            case "BRANCH": part = [text for branch in value[1] for text in spellings(branch)]
            case "SUBPATTERN": part = spellings(value[3])
            case "MAX_REPEAT" if value[:2] == (0, 1): part = ["", *spellings(value[2])]
            case _: raise ValueError(kind)
        found = [a + b for a in found for b in part]
    return found


def test_every_spelling_of_a_licence_is_reached(spark):
    for rule in licences.RULES:
        for text in spellings(_parser.parse(rule.pattern.pattern)):
            assert rule.pattern.search(f" {text} ") and rule.keyword in text.split()
    texts = {"SPDX-License-Identifier: 0BSD": ("0bsd", 1.0), "as FreeBSD": ("bsd-2-clause", 0.6), "GPL2": ("gpl-2.0", 0.6), "GNU GPL3": ("gpl-3.0", 0.6),
             "GPLv 3": ("gpl-3.0", 0.6), "GPLv2": ("gpl-2.0", 0.6), "OpenRAILM": ("openrail", 0.6),
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ("mit", 0.8)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.labels, r.score) for r in licences.scan_licences(docs).collect()} == dict(enumerate(texts.values()))


def test_long_blanks_count_as_the_library_counts_them():
    import tiktoken
    encoding = tiktoken.Encoding("v1", pat_str=token_counts.SPLIT, mergeable_ranks=token_counts.read_ranks(tokenizer_file(RANKS)), special_tokens={})
    for text in ("a" + " " * 20000 + "b", " " * 20001, "x\n" + "\n \t" * 5000 + "'s", "\u2003" * 10000 + "\n1" + " " * 10000, "é" + " " * 9999 + "\xa0z"):
        assert token_counts.token_number(encoding, text) == len(encoding.encode_ordinary(text))
    assert token_counts.token_number(encoding, "a" + " " * 2_000_000 + "b" + "\n" * 1_000_000) > 2


def test_token_totals_follow_changes(spark, scratch):
    ranks = token_counts.read_ranks(tokenizer_file(RANKS))
    docs = spark.createDataFrame([(1, "a b c", "s", "en"), (2, "hello", "s", "en"), (3, None, None, "de")], "doc_id long, text string, source string, lang string")
    counts = token_counts.count_tokens(docs, ranks, "v1")
    folder = os.path.join(scratch, "totals")
    read = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, folder).collect()}
    for _ in range(2):  # committing a batch again changes nothing
        token_counts.commit(token_counts.inserted(counts), folder, "one")
        assert read() == {("s", "en"): (2, 4), (None, "de"): (1, 0)}
    longer = docs.where("doc_id = 2").withColumn("text", F.lit("hello hello"))
    token_counts.commit(token_counts.revised(counts.where("doc_id = 2"), token_counts.count_tokens(longer, ranks, "v1")), folder, "two")
    token_counts.commit(token_counts.deleted(counts.where("doc_id = 3")), folder, "three")
    assert read() == {("s", "en"): (2, 5)}
    token_counts.commit(token_counts.deleted(counts.limit(0)), folder, "two")
    assert read() == {("s", "en"): (2, 4)}


def test_token_totals_of_a_folder_come_by_several_batches(spark, scratch, monkeypatch):
    rows = [(i if i else None, "some words " * (i % 7), "ab"[i % 2], None if i % 5 == 0 else "en") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    folder = os.path.join(scratch, "totals")
    monkeypatch.setattr(jobs, "new_folder", lambda *_: folder)
    got = jobs.token_totals(spark, scratch)
    counts = token_counts.count_tokens(docs, token_counts.read_ranks(tokenizer_file(RANKS)), RANKS.partition(".")[0])
    plain = counts.groupBy(*token_counts.GROUP).agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
    changes = {r.batch: (r.d, r.t) for r in spark.read.parquet(folder).groupBy("batch").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).collect()}
    assert set(changes) == {"first", "second", "revised", "deleted", "restored"}
    assert changes["revised"][0] == 0 < changes["revised"][1] and changes["deleted"][0] == -changes["restored"][0] < 0


@pytest.mark.parametrize("block, tile", [(16384, 1024), (40, 7)])
def test_nearest_matches_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    monkeypatch.setattr(neighbours, "TILE", tile)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 12)).astype(np.float32)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, []), (402, [0.0] * 12), (403, [None] + [1.0] * 11), (404, [float("nan")] * 12), (405, [float("inf")] * 12), (None, [1.0] * 12), (60, rows[60][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 10 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float)
    assert sorted(found) == list(range(0, 300, 10))
    for q, near in found.items():
        products = np.round(exact @ exact[q], 12)
        products[q] = -np.inf
        assert near == np.lexsort((np.arange(300), -products))[:7].tolist()
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0
