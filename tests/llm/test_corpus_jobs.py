"""The jobs over a folder of corpus tables and the chain of stages, on small tables made up here."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
import tiktoken
import xxhash

import corpus_pipeline
from ludolake.llm import jobs
from ludolake.llm.byte_bpe import read_ranks
from ludolake.llm.tables import read_tokenizer
from ludolake.llm.token_counts import SPLIT

COPIES = {700 + i: 2 * i + 1 for i in range(20)}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random words; "zorgish" and "blarg" stand for abuse in every fifth text, 40 texts end with one long passage, 20 are copies."""
    draw = random.Random(6)
    words = ["".join(draw.choices("aeioulmnrst", k=6)) for _ in range(400)]
    passage = " ".join(draw.choices(words, k=60))
    found = {i: " ".join([*draw.choices(words, k=50), *(["zorgish", "blarg"] if i % 5 == 0 else [])]) for i in range(700)}
    found |= {i: f"{found[i]}\n{passage}" for i in range(401, 600, 5)}
    found |= {copy: found[of] for copy, of in COPIES.items()}
    return found | {900: None, 901: "", 902: "The MIT license or the Apache License, not the MIT License"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    home = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{home}/documents.parquet")
    labels = [(i, int("blarg" in (t or ""))) for i, t in texts.items() if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{home}/labels.parquet")
    items = [(1, " ".join(texts[1].split()[5:20])), (2, "words of no document at all stand in this second item here")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{home}/benchmark.parquet")
    return home


def test_stages_follow_one_another(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    peaceful, without_lines, distinct = kept
    toxic = {i for i, t in texts.items() if "blarg" in (t or "")}
    clean = texts.keys() - toxic
    assert len(toxic - peaceful.keys()) > 0.95 * len(toxic) and len(clean & peaceful.keys()) > 0.98 * len(clean)
    assert without_lines.keys() == peaceful.keys()
    for i, text in without_lines.items():
        assert (text or "").rstrip("\n") == (texts[i] or "").split("\n")[0]
    for copy, of in COPIES.items():
        assert len({copy, of} & distinct.keys()) == len({without_lines[i] for i in (copy, of) if i in without_lines})
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == distinct.keys()
    assert all(sum(r.length for r in packed if r.doc_id == i) == next(r.doc_tokens for r in packed if r.doc_id == i) for i in (3, 402, 901) if i in distinct)


def test_licence_columns(spark, folder):
    found = {r.doc_id: r for r in jobs.license_scan(spark, folder).collect()}
    row = found[902]
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels) == (11, 3, 1, 9, "apache,mit", "apache,mit")
    assert found[900].n_words == found[900].n_base == 0 and found[900].first_word is None and found[900].labels == "" and found[900].score == 0


def test_encoded_digests(spark, folder, texts):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(read_tokenizer("byte_bpe_multi_50k.tiktoken")), special_tokens={})
    for row in jobs.encoded_documents(spark, folder).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_toxicity_columns(spark, folder, texts):
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in rows)
    tested = [r for r in rows if r.held_out]
    assert sum(r.predicted == ("blarg" in (texts[r.doc_id] or "")) for r in tested) > 0.95 * len(tested)


def test_fingerprints_of_whole_texts(spark, folder, texts):
    rows = {r.doc_id: r for r in jobs.similar_documents(spark, folder).collect()}
    for i, row in rows.items():
        words = (texts[i] or "").lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        assert row.fingerprint == f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"
    assert all(rows[copy].component_id == rows[of].component_id <= of for copy, of in COPIES.items())


def test_contaminated_columns(spark, folder):
    found = {r.doc_id: r for r in jobs.contaminated_documents(spark, folder).collect()}
    assert {i for i, r in found.items() if r.contaminated} == {1, 700}
    assert (found[1].n_hit, found[1].n_items, found[1].items_sha256) == (15, 1, hashlib.sha256(b"1").hexdigest())
    assert (found[900].n_hit, found[900].n_items, found[900].items_sha256) == (0, 0, hashlib.sha256(b"").hexdigest())
