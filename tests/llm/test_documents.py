"""Operators over texts, compared with plain versions of the same rules on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludolake.llm.byte_bpe import SqlBpe, encode_and_decode, read_ranks
from ludolake.llm.license_texts import PHRASES, TEMPLATES
from ludolake.llm.licenses import LicenseScanner, scan_licenses
from ludolake.llm.line_templates import drop_recurring_lines
from ludolake.llm.packing import pack_documents, plan_windows
from ludolake.llm.sharding import shard_records
from ludolake.llm.simhash import group_near_duplicates, keep_one_of_each, near_roots
from ludolake.llm.tables import read_tokenizer
from ludolake.llm.token_counts import SPLIT, count_tokens
from ludolake.llm.toxicity import drop_toxic, hash_below, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, n long, component_id string, hash int"


def invented_texts() -> list[str | None]:
    """Words strung together at random, plus odd texts: null, empty, blanks, other scripts, special strings, one very long word."""
    draw = random.Random(4)
    words = ["the", "of", "and", "Licensed", "under", "MIT", "License,", "apache", "license", "über", "naïve.", "don't", "42", "x-1", "général"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(60)]
    return [None, "", "  ", "\n", "a  b \n\n c", "日本語 テキスト", "<|endoftext|> inside", "x" * 3000, "\x1c a \x1db.\x1c", "é́ ΑΣ İ", *texts, texts[0], texts[0] + " end"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with column names that operators use themselves; one row twice, one without a key."""
    rows = [(i, t, i, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-3], (None, "no key", 0, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_license_phrases_and_spans(spark, docs, texts, empty):
    words = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in scan_licenses(docs, "doc_id", "text").where("doc_id is not null").collect():
        own = words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        expected = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split())
        assert sorted((p.start, p.label) for p in row.phrases) == expected and row.n_words == len(own)
    changed = TEMPLATES["mit-text"].replace("charge", "payment").replace("Software without", "product without")
    found = scan_licenses(spark.createDataFrame([(1, "Some words first. " + changed), (2, "free of charge to any person")], "doc_id long, text string"), "doc_id", "text")
    spans = {r.doc_id: [(s.start, s.label) for s in r.spans] for r in found.collect()}
    assert (3, "mit-text") in spans[1] and not spans[2]
    assert scan_licenses(empty, "doc_id", "text").count() == 0


def test_phrases_may_share_a_label():
    scanner = LicenseScanner({"mit license": "mit", "expat license": "mit"}, TEMPLATES)
    assert scanner.scan("the MIT License or Expat License")[1] == [(1, "mit"), (4, "mit")]


def test_whole_template_that_begins_a_longer_one():
    scanner = LicenseScanner({}, {"line": "released under the terms below", "notice": "released under the terms below the authors give no warranty of any kind"})
    assert scanner.scan("Released under the terms below. The end")[2] == [(0, 5, "line", 1.0)]


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 1.1", set()),
    ("Licensed under the Apache License, Version 2.0", {"apache-2.0"}),
    (TEMPLATES["apache-2.0-notice"].replace("2.0", "1.1"), set()),
    ("licensed under the GNU General Public License, version 1", set()),
    ("licensed under the GNU General Public License, version 2", {"gpl-2.0"}),
    ("licensed under the GNU Lesser General Public License, version 3", {"lgpl-3.0"}),
    ("This program is free software: " + TEMPLATES["agpl-notice"], {"agpl-notice"}),
    ("This program is free software: " + TEMPLATES["lgpl-notice"], {"lgpl-notice"}),
    (TEMPLATES["gpl-notice"], {"gpl-notice"}),
    ("Licensed under CC BY-SA 4.0", {"cc-by-sa"}),
    (TEMPLATES["bsd-text"] + TEMPLATES["bsd-3-clause"] + TEMPLATES["bsd-disclaimer"], {"bsd-text", "bsd-3-clause", "bsd-disclaimer"}),
    (TEMPLATES["mit-text"] + TEMPLATES["permissive-disclaimer"], {"mit-text", "permissive-disclaimer"}),
])
def test_neighbouring_licences_are_told_apart(text, labels):
    assert {label for _, _, label, _ in LicenseScanner().scan("Words before. " + text + " and after it")[2]} == labels


def test_every_template_and_one_word_phrases_are_found():
    scanner = LicenseScanner({"copyleft": "gpl"})
    for label, text in TEMPLATES.items():
        assert label in {s[2] for s in scanner.scan(text)[2]}
    assert scanner.scan("a copyleft clause")[1] == [(1, "gpl")]


def test_token_counts_equal_the_library(docs, texts, empty):
    file = read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(file.decode())
    rows = count_tokens(docs, "doc_id", "text", file, context=50).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no key" if row.doc_id is None else texts[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(text.encode()), n > 50)
    assert count_tokens(empty, "doc_id", "text", file).count() == 0


def test_bpe_round_trip(docs, texts, empty):
    file = read_tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(file), special_tokens={})
    for row in encode_and_decode(docs, "doc_id", "text", file).where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        assert row.ids == ",".join(map(str, library.encode_ordinary(text))) and bytes(row.decoded) == text.encode()
    assert encode_and_decode(empty, "doc_id", "text", file).count() == 0


def test_words_of_every_length_equal_the_library():
    file, draw = read_tokenizer("byte_bpe_multi_50k.tiktoken"), random.Random(8)
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(file), special_tokens={})
    words = ["".join(draw.choices("aaeinorstthéüж語", k=n)) for n in range(1, 70) for _ in range(20)] + ["a" * n for n in range(40, 56)]
    for word, (n, ids, spelled) in zip(words, SqlBpe(file).encode(words), strict=True):
        expected = library.encode_ordinary(word)
        assert (n, ids, spelled) == (len(expected), ",".join(map(str, expected)), word.encode())


def test_very_long_words_equal_the_library():
    file, draw = read_tokenizer("byte_bpe_multi_50k.tiktoken"), random.Random(9)
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(file), special_tokens={})
    letters = "abcdefghijklmnopqrstuvwxyz"
    runs = "".join(draw.choice(["a" * draw.randint(1, 90), draw.choice(letters)]) for _ in range(300))
    words = ["".join(draw.choices(letters, k=200_000)), "".join(draw.choices("語日本人中国大学生", k=5000)), "b" + "a" * 20_001, "x" + "abc" * 5000,
             "=" * 5001, " " * 5001, runs, *("".join(draw.choices("acgt", k=n)) for n in range(58, 200))]
    for word, (n, ids, spelled) in zip(words, SqlBpe(file).encode(words), strict=True):
        expected = library.encode_ordinary(word)
        assert (n, ids, spelled) == (len(expected), ",".join(map(str, expected)), word.encode())


def test_packing_places_every_token_once(docs, texts, empty):
    file = read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(file.decode())
    pieces = pack_documents(docs.where("doc_id is not null"), "doc_id", "text", file, window=128, keep_ids=True).toPandas()
    copies = docs.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.array([*library.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids, 2], "<u4")
        assert own.length.sum() == len(ids) * copies[doc_id] and (own.doc_tokens == len(ids)).all()
        for piece in own.itertuples():
            part = ids[piece.start:piece.start + piece.length].tobytes()
            assert bytes(piece.ids) == part and piece.ids_crc32 == zlib.crc32(part)
    windows = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (windows.length.sum() <= 128).all()
    assert all((w.offset == w.length.cumsum() - w.length).all() for _, w in windows)
    assert pack_documents(empty, "doc_id", "text", file).count() == 0


def test_windows_are_filled_as_far_as_lengths_allow():
    plan = plan_windows({7: 3, 5: 2, 3: 1, 2: 4}, 10)
    held = Counter()
    for length, _, n, window, _ in plan.tolist():
        held[window] += length * n
    assert max(held.values()) == 10 and all(window < 4 + 1 for window in held)


def slow_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    rows = group_near_duplicates(docs.where("doc_id is not null"), "doc_id", "text").collect()
    prints = {i: slow_fingerprint(t or "") for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows} == {(i, prints[i], group[i]) for i in prints}
    kept = keep_one_of_each(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert group_near_duplicates(empty, "doc_id", "text").count() == 0 and keep_one_of_each(empty, "doc_id", "text").count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_distances(radius):
    draw = np.random.default_rng(radius)
    values = draw.integers(0, 2**63, 12, dtype=np.uint64)[draw.integers(0, 12, 300)]
    for _ in range(4):
        values ^= np.uint64(1) << draw.integers(0, 64, 300, dtype=np.uint64) * draw.integers(0, 2, 300, dtype=np.uint64)
    sizes, first = np.array([1, 2, 7, 90, 200]), 0
    roots = near_roots(values, sizes, radius)
    for size in sizes:
        own = values[first:first + size]
        near, expected = np.bitwise_count(own[:, None] ^ own) <= radius, np.arange(size)
        for _ in range(size):
            expected = np.array([expected[n].min() for n in near])
        assert (roots[first:first + size] - first == expected).all()
        first += size


def test_recurring_lines_go_and_documents_stay(spark, empty):
    # Made-up texts: a footer with a date and a name in it, and a document with many copies.
    own = [(i, f"Only text {chr(97 + i)} has line {chr(97 + i) * 9} here and goes on for some more words of its own\nThis page was last seen on {i} May by user{i} and saved\nmore of {chr(97 + i) * 5}") for i in range(12)]
    copies = [(100 + i, "A document that was copied\nwhole many times\nand has nothing else") for i in range(20)]
    odd = [(200, None), (201, ""), (None, "no key\n\n"), (202, "one"), (202, "one")]
    docs = spark.createDataFrame(own + copies + odd, "doc_id long, text string").withColumn("line", F.lit(1))
    out = drop_recurring_lines(docs, "doc_id", "text", report="dropped")
    assert out.columns == ["doc_id", "text", "line", "dropped"] and out.count() == docs.count()
    found = {r.doc_id: r for r in out.collect()}
    assert all(found[i].text == "\n".join(t.split("\n")[::2]) and found[i].dropped == 1 for i, t in own)
    assert all(found[i].text == t for i, t in copies) and found[200].text is None and found[201].text == ""
    assert drop_recurring_lines(empty, "doc_id", "text").count() == 0


def invented_words(seed: int, n: int) -> str:
    """Words that no other seed gives, made up for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(n))


def test_copies_count_once_for_recurring_lines(spark):
    # Made-up texts: a footer in six documents, one of them copied 30 times, and in a short one that has little else.
    footer = "All rights to this page are reserved by its owners"
    own = {i: invented_words(i, 30) for i in range(6)} | {6: "short"}
    rows = [(i, f"{t}\n{footer}") for i, t in own.items()] + [(100 + i, f"{own[0]}\n{footer}") for i in range(30)]
    # Near-copies differ in one word of one line; their other line stays.
    body = invented_words(50, 60)
    near = [(200 + i, f"{body} {invented_words(60 + i, 1)}\n{invented_words(51, 20)}") for i in range(12)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows + near, "doc_id long, text string"), "doc_id", "text").collect()}
    assert all(found[i] == own.get(i, own[0]) for i, _ in rows)
    assert all(found[i] == t for i, t in near)


def test_long_lines_recur_from_two_documents_on(spark):
    passage, line = invented_words(70, 55), invented_words(71, 12)
    own = {i: invented_words(72 + i, 40) for i in range(2)}
    # A document and its near-copy, made up for the test, keep the long line they share.
    near = [(10 + i, f"{invented_words(80, 60)}\n{invented_words(81, 20)} {invented_words(82 + i, 1)}") for i in range(2)]
    rows = [(i, f"{t}\n{passage}\n{line}") for i, t in own.items()]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows + near, "doc_id long, text string"), "doc_id", "text").collect()}
    assert found == {i: f"{t}\n{line}" for i, t in own.items()} | dict(near)


def test_rows_of_numbers_are_no_boilerplate(spark):
    # Made-up tables: every row is different, but all have three numbers, or a word and seven numbers.
    rows = [(i, f"{invented_words(90 + i, 30)}\n{i}.5 {i + 30} {i * 7}\ntotal {' '.join(str(i * n) for n in range(7))}") for i in range(8)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.doc_id: r.text for r in found} == dict(rows)


def test_shards_move_only_to_the_new_one(docs, texts, empty):
    rows = shard_records(docs, "doc_id", "text").collect()
    assert len(rows) == len(texts) + 2
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    known = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert all(known[i].size == len((t or "").encode()) + 1 and known[i].text_crc32 == zlib.crc32((t or "").encode()) for i, t in enumerate(texts))
    weighted = shard_records(docs.sparkSession.range(20_000).withColumn("text", F.lit("")), "id", "text", weights=(1.0, 3.0))
    assert abs(weighted.where("shard = 1").count() / 20_000 - 0.75) < 0.02
    assert shard_records(empty, "doc_id", "text").count() == 0


def test_toxicity_on_held_out_texts(spark, docs, empty):
    # Made-up texts: "zorgish" and "blarg" stand for abuse; one in four labels is missing.
    draw = random.Random(5)
    plain = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(300)]
    rows = [(i, " ".join([*draw.choices(plain, k=40), *(draw.choices(["zorgish", "blarg"], k=2) if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.where("doc_id % 4 <> 3").select("doc_id", "toxic")
    model = train_toxicity(table.drop("toxic"), labels, "doc_id", "text", "toxic", F.col("doc_id") < 600)
    scored = score_toxicity(table, "doc_id", "text", model).join(table, "doc_id").where("doc_id >= 600").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) > 0.97 * len(scored)
    kept = drop_toxic(docs, "text", model)
    assert kept.columns == docs.columns and kept.count() == docs.count() and drop_toxic(empty, "text", model).count() == 0
    unlabelled = train_toxicity(empty, labels.limit(0), "doc_id", "text", "toxic", F.lit(True))
    assert all(0 <= r.score < 0.5 for r in score_toxicity(docs, "doc_id", "text", unlabelled).collect())


def test_a_bounded_sample_of_a_huge_table_is_not_empty():
    assert 0 < hash_below(10_000 / 50e9) + 2**63 < 2**64 / 4e6
    assert hash_below(0.5) == 0


def test_short_and_blank_lines_stay(spark):
    """Code-like texts with Windows line ends, and columns with the names that the operators use themselves."""
    rows = [(i, f"def unique_{'abcdefgh'[i]}() {{\r\n  \r\n  all rights reserved by the authors\r\n}}\r\n", 1, "x", 2, 3) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int, row string, own int, doc int")
    out = drop_recurring_lines(docs, "doc_id", "text")
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {i: text.replace("  all rights reserved by the authors\r\n", "") for i, text, *_ in rows}
    assert keep_one_of_each(docs, "doc_id", "text").columns == docs.columns
