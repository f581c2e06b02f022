"""Phrase mining against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ludolake.llm import phrases
from ludolake.llm.phrases import mine_phrases

SCHEMA = "lang string, text string, phrase int, count string"


def invented_rows() -> list[tuple[str | None, str | None]]:
    """Random words around phrases that always stand together; odd texts; one language with a third of all rows and one that is null."""
    draw = random.Random(11)
    fixed = ["New York City", "machine learning", "of the", "in\tthe  end", "a a a a", "ça va bien", "x1 y2 z3 w4 v5 u6"]
    rows = []
    for i in range(900):
        words = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice("abcdefgh") + draw.choice("xyz ") for _ in range(draw.randrange(40))]
        rows.append((draw.choice(["en", "en", "de", None]), "".join(w + draw.choice([" ", " ", " ", ". ", "\n", ", "]) for w in words)))
    return [*rows, ("en", None), ("en", ""), ("fr", " \t .\n"), (None, "alone"), *[rows[0]] * 40]


def plainly(rows: list, least: int, longest: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, words[i:i + k]) for lang, words in frequent for k in range(2, len(words)) for i in range(len(words) - k + 1)
              if counts[lang, words] >= counts[lang, words[i:i + k]]}
    out = []
    for lang, words in frequent - inside:
        a, n = counts[lang, words], totals[lang]
        cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words), counts[lang, words[:k]], counts[lang, words[k:]], n))
    ranks = Counter()
    found = []
    for lang, score, a, phrase, l, r, n in sorted(out, key=lambda x: (*x[:3], x[3].encode())):
        ranks[lang] += 1
        if ranks[lang] <= top:
            found.append((lang, ranks[lang], phrase, -a, l, r, n, -score))
    return found


@pytest.mark.parametrize("lowered, bits", [(0.35, 1 << 27), (3.0, 1 << 27), (0.35, 1 << 7)])
def test_phrases_equal_plain_counting(spark, monkeypatch, lowered, bits):
    """Also with a bar so high that the sample proposes little, and with a table so small that most phrases share bits."""
    monkeypatch.setattr(phrases, "LOWERED", lowered)
    monkeypatch.setattr(phrases, "BITS", bits)
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    for least, longest, top in ((20, 5, 2000), (50, 3, 7)):
        found = mine_phrases(docs, "text", "lang", least, longest, top).collect()
        assert [tuple(r) for r in sorted(found, key=lambda r: (r.lang, r["rank"]))] == plainly(rows, least, longest, top)


def test_words_of_a_frequent_phrase_are_sent_a_few_times(spark, monkeypatch):
    """Not once from every part of the text, of which there are more the longer it is."""
    sent, map_parts = spark.sparkContext.accumulator(0), phrases.map_parts

    def counted(df, function, schema):
        def run(batches):
            for batch in function(batches):
                sent.add(batch.num_rows)
                yield batch
        return map_parts(df, run if "phrase" in schema else function, schema)

    monkeypatch.setattr(phrases, "map_parts", counted)
    draw = random.Random(5)
    rows = [("en", ". ".join(f"w{k} v{k}" for k in draw.sample(range(100), 20))) for _ in range(3000)]  # made up for the test
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(40)
    assert mine_phrases(docs, "text", "lang").count() == 100
    assert 301 <= sent.value < 10 * 301  # 200 words, 100 pairs and the count of all words


def test_long_texts_are_read_in_parts(monkeypatch):
    text = b"One two. three\tfour\n\nfive six seven eight nine ten; x"
    whole = list(phrases.pieces(text))
    assert len(whole) == 1 and phrases.read_words(whole[0])[0].to_pylist()[:3] == [b"one", b"two", b"three"]
    for size in (1, 7, 20, 50):
        monkeypatch.setattr(phrases, "SLICE", size)
        parts = list(phrases.pieces(text))
        assert b"".join(p.tobytes() for p in parts) == whole[0].tobytes() and all(p[0] == 10 for p in parts[1:])


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([("en", "a b", 1, "x")], SCHEMA)
    assert mine_phrases(docs, "text", "lang").count() == 0
    assert mine_phrases(docs.limit(0), "text", "lang").count() == 0
