"""Benchmark passages against a plain search, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ludolake.llm import contamination
from ludolake.llm.contamination import drop_contaminated, find_passages, longest_matches, suffix_array

SCHEMA = "doc_id long, text string, spans int, items string"


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows_of(words: list[str], window: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


@pytest.fixture(scope="module")
def items() -> list[tuple[int | None, str | None]]:
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abcdefghij", k=draw.randrange(4, 40))) for _ in range(30)]
    return [*enumerate(texts), (40, texts[3]), (41, None), (42, "--"), (43, "Ünique, OK"), (None, "no id here at all"), (3, texts[5])]


@pytest.fixture(scope="module")
def texts(items) -> list[str | None]:
    draw = random.Random(9)
    made = [" ".join(draw.choices("abcdefghij", k=draw.randrange(200))) for _ in range(150)]
    quoting = [made[i] + " z " + items[i][1].upper().replace(" ", ", ") + ".\n" + made[i + 1] for i in range(20)]
    return [None, "", "...", "ünique ok", "Ünique", "no id; HERE at all", items[0][1], *made, *quoting, quoting[0] * 30]


def test_suffix_array():
    draw = np.random.default_rng(1)
    for n in (1, 2, 300):
        letters = draw.integers(0, 3, n)
        assert suffix_array(letters).tolist() == sorted(range(n), key=lambda i: letters[i:].tolist())


@pytest.mark.parametrize("block", [1 << 24, 200])
def test_hits_equal_a_plain_search(spark, items, texts, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate([*texts, texts[-1]])], SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for window in (10, 4):
        windows = [(i, w) for i, t in items for w in windows_of(words_of(t), window)]
        rows = find_passages(docs, "doc_id", "text", benchmark, "item_id", "text", window).collect()
        assert len(rows) == len(texts) + 1
        for r in rows:
            own, hit, found = words_of([*texts, texts[-1]][r.doc_id]), set(), set()
            places = {n: {} for n in {len(w) for _, w in windows}}
            for n, at in places.items():
                for i in range(len(own) - n + 1):
                    at.setdefault(tuple(own[i:i + n]), []).append(i)
            for item, w in windows:
                for i in places[len(w)].get(w, []):
                    hit.update(range(i, i + len(w)))
                    found.add(item)
            assert r.n_words == len(own) and r["items"] == sorted(str(i) for i in found if i is not None)
            assert {i for s in r.spans for i in range(s.start, s.start + s.length)} == hit
            assert all(a.start + a.length < b.start for a, b in zip(r.spans, r.spans[1:]))
        hit = {r.doc_id for r in rows if r.spans}
        kept = drop_contaminated(docs, "text", benchmark, "text", window)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(len(texts) + 1)) - hit


def test_longest_matches(spark, items, texts):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    benchmark = spark.createDataFrame([x for x in items if x[0] != 3], "item_id int, text string")
    rows = {r["item"]: r for r in longest_matches(docs, "doc_id", "text", benchmark, "item_id", "text").collect()}
    padded = [" " + " ".join(words_of(t)) + " " for t in texts]
    for item, text in items:
        own = words_of(text)
        if item is None or item == 3 or not own:
            continue
        spans = [(n, i) for n in range(min(10, len(own)), len(own) + 1) for i in range(len(own) - n + 1) if any(f" {' '.join(own[i:i + n])} " in p for p in padded)]
        if not spans:
            assert str(item) not in rows
            continue
        r = rows[str(item)]
        assert r.length == max(spans)[0]
        assert words_of(texts[r.doc_id])[r.start:r.start + r.length] == own[r.item_start:r.item_start + r.length]


def test_empty_tables(spark, items, texts):
    docs = spark.createDataFrame([(1, items[0][1], 0, "x")], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert find_passages(docs.limit(0), "doc_id", "text", benchmark, "item_id", "text").count() == 0
    assert find_passages(docs, "doc_id", "text", benchmark.limit(0), "item_id", "text").first().spans == []
    assert drop_contaminated(docs, "text", benchmark.limit(0), "text").count() == 1
    assert longest_matches(docs, "doc_id", "text", benchmark.limit(0), "item_id", "text").count() == 0
