"""Phrases whose words occur together more often than chance, mined with a sample first.

As in Toivonen's method, phrases that are frequent in a sample, at a lowered
bar, are proposed.  A pass over all documents counts the proposals and their
border: phrases that aren't proposed though both phrases one word shorter in
them are.  If a phrase of the border turns out frequent, phrases around it may
have been missed; a further pass counts these at all lengths, which closes the
search.

These passes sum counts by the phrases' hashes, which take little room.  A phrase
is known by 96 bits: among a trillion phrases, the chance that a given one shares
them with another is below one in 10^16.  The words of the frequent phrases are
then read from growing parts of the documents, each of which is asked only for
those still without words, so a phrase is sent a few times however long the text.
Proposals are passed to the tasks as a bit table of bounded size; a phrase that
shares its bit with a proposal is counted as well, which costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludolake.llm.tables import Scratch, map_parts

#: Most bits of the table of proposals, which has one for each word of the sample, and bytes of text that are counted at once.
BITS, SLICE = 1 << 27, 1 << 23
#: Share of documents in the sample, and part of the expected count from which a phrase is proposed.
SAMPLE, LOWERED = 1 / 8, 0.35
#: Shares of the documents in which the words of frequent phrases are looked up, one after the other; the last is all of them.
LOOKED_UP = (1 / 512, 1 / 64, 1 / 8, 1)
#: By which the hash of a phrase is multiplied before that of the next word is added.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Lower-cases A-Z; punctuation and line ends (10) end a piece, blanks and tabs (32) a word.
SIGNS = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b in b" \t" else b for b in range(256))


def pieces(text: bytes) -> Iterator[np.ndarray]:
    """Parts of a text, in which signs are replaced, of about ``SLICE`` bytes; none cuts a piece."""
    signs = np.frombuffer(text.translate(SIGNS), np.uint8)
    start = 0
    while start < len(signs):
        end = start + SLICE
        while end < len(signs) and not (stops := np.flatnonzero(signs[end:end + SLICE] == 10)).size:
            end += SLICE
        end = end + int(stops[0]) if end < len(signs) else len(signs)
        yield signs[start:end]
        start = end


def read_words(signs: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, each word's number among them, and how many words of its piece follow it."""
    inside = (signs != 32) & (signs != 10)
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    # With the signs between them taken out, words lie end to end.
    offsets = np.append((np.cumsum(inside, dtype=np.int32) - 1)[starts], np.int32(inside.sum()))
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(signs[inside])]).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(signs == 10), starts)
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.searchsorted(piece, piece, "right") - np.arange(len(starts)) - 1


@dataclass
class Proposals:
    """Phrases that may be frequent, as bits; phrases of more than ``known`` words are not judged yet."""

    bits: np.ndarray
    known: int

    def may_be_frequent(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length > self.known:
            return np.ones(len(hashes), bool)
        place = hashes % np.uint64(64 * len(self.bits))
        return (self.bits[place >> np.uint64(6)] >> (place % np.uint64(64)) & np.uint64(1)).astype(bool)


def count_phrases(signs: np.ndarray, seed: int, longest: int, now: Proposals,
                  before: Proposals | None = None) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Per number of words: phrases with their hashes, checksums and counts; the phrase of no words counts all words.

    A phrase is counted if ``now`` allows both phrases one word shorter in it.
    With ``before``, the proposals of an earlier pass, phrases which that pass
    has counted are left out, and those it hasn't are taken for frequent.
    """
    words, ids, following = read_words(signs)
    digests = b"".join(xxhash.xxh3_128_digest(w, seed) for w in [*words.to_pylist(), b""])
    own, sums = np.ascontiguousarray(np.frombuffer(digests, np.uint64).reshape(-1, 2).T)
    if before is None:
        yield 0, pa.array([b""]), own[-1:], sums[-1:], np.array([len(ids)])
    phrases, group, hashes, checks = words, ids, own[ids], sums
    live, counted = np.ones(len(ids), bool), np.full(len(ids), before is not None)
    first = np.unique(ids, return_index=True)[1]
    for length in range(1, longest + 1):
        if length > 1:
            live &= now.may_be_frequent(hashes, length - 1) | (~counted if before else False)
            if before:
                counted &= before.may_be_frequent(hashes, length - 1)
                counted[:-1] &= counted[1:]
            live[:-1] &= live[1:]
            live &= following >= length - 1
            at = np.flatnonzero(live)
            last = ids[at + length - 1]
            _, index, inverse = np.unique(group[at] * len(words) + last, return_index=True, return_inverse=True)
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(group[at[index]])), words.take(pa.array(last[index])), b" ")
            checks = checks[group[at[index]]] * FACTOR + sums[last[index]]
            group, first = np.full(len(ids), -1), at[index]
            group[at] = inverse
            hashes = hashes * FACTOR
            hashes[:len(ids) - length + 1] += own[ids[length - 1:]]
        if not len(first):
            return
        new = np.flatnonzero(~counted[first])
        yield length, phrases.take(pa.array(new)), hashes[first[new]], checks[new], np.bincount(group[live], minlength=len(first))[new]


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, one after the other."""
    for lang in batch.column(0).unique():
        yield lang.as_py(), b"\n".join(batch.column(1).filter(pc.equal(batch.column(0), lang)).cast(pa.binary()).to_pylist())


def as_columns(hashes: np.ndarray, checks: np.ndarray) -> list[pa.Array]:
    """``hash`` and ``check``, the 96 bits by which a phrase is known."""
    return [pa.array(hashes.view(np.int64)), pa.array((checks >> np.uint64(32)).astype(np.uint32).view(np.int32))]


def hashed_counts(df: DataFrame, longest: int, now: Proposals, before: Proposals | None = None) -> DataFrame:
    """Counts by ``hash`` and ``check`` over all rows of ``df`` (``lang``, ``text``); see :func:`count_phrases`.

    While proposals are still made, those lengths that ``now`` has judged are left out.
    """
    shared, judged = df.sparkSession.sparkContext.broadcast((now, before)), now.known if 0 < now.known < longest else -1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, signs in ((lang, signs) for batch in batches for lang, text in by_language(batch) for signs in pieces(text)):
            for length, _, hashes, checks, counts in count_phrases(signs, xxhash.xxh64_intdigest(lang), longest, *shared.value):
                if length > judged:
                    yield pa.record_batch([*as_columns(hashes, checks), pa.array(counts)], ["hash", "check", "count"])

    # Each task has counted its own phrases, most of which are rare: summing them again before the shuffle would only fill memory.
    return map_parts(df, count, "hash long, check int, count long").repartition("hash").groupBy("hash", "check").agg(F.sum("count").alias("count"))


def read_phrases(df: DataFrame, longest: int, frequent: Proposals, wanted: Proposals) -> DataFrame:
    """``lang``, ``length`` and ``phrase`` by ``hash`` and ``check`` for phrases in ``df`` that ``wanted`` allows."""
    shared = df.sparkSession.sparkContext.broadcast((frequent, wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, wanted = shared.value
        for lang, signs in ((lang, signs) for batch in batches for lang, text in by_language(batch) for signs in pieces(text)):
            for length, phrases, hashes, checks, _ in count_phrases(signs, xxhash.xxh64_intdigest(lang), longest, frequent):
                kept = wanted.may_be_frequent(hashes, length)
                names = phrases.filter(pa.array(kept)).cast(pa.string())
                yield pa.record_batch([*as_columns(hashes[kept], checks[kept]), pa.repeat(lang, len(names)), pa.array(np.full(len(names), length, np.int32)), names],
                                      ["hash", "check", "lang", "length", "phrase"])

    return map_parts(df, read, "hash long, check int, lang string, length int, phrase string").distinct()


def propose(phrases: DataFrame, earlier: Proposals, known: int) -> Proposals:
    """The earlier proposals and the bits of ``phrases``; the driver gets no more numbers than the table has."""
    size = 64 * len(earlier.bits)  # a power of two
    rows = (phrases.select(F.col("hash").bitwiseAND(F.lit(size - 1)).alias("place")).groupBy(F.expr("place div 64").alias("row"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("bits")).toArrow())
    bits = earlier.bits.copy()
    bits[rows["row"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return Proposals(bits, known)


def add_words(found: DataFrame, df: DataFrame, longest: int, nothing: Proposals, scratch: Scratch) -> DataFrame:
    """The phrases of ``found`` with ``lang``, ``length`` and ``phrase``, looked up in ``df``."""
    frequent = wanted = propose(found, nothing, longest)
    named, left = [], found
    for step, share in enumerate(LOOKED_UP):
        part = df.sample(share, seed=2 + step) if share < 1 else df
        named.append(scratch.keep(left.join(read_phrases(part, longest, frequent, wanted), ["hash", "check"]), f"named-{step}"))
        left = scratch.keep(left.join(named[-1], ["hash", "check"], "left_anti"), f"unnamed-{step}")
        wanted = propose(left, nothing, longest)
        if not wanted.bits.any():
            break
    return reduce(DataFrame.unionByName, named)


def frequent_phrases(df: DataFrame, least: int, longest: int, scratch: Scratch) -> DataFrame:
    """All phrases of up to ``longest`` words with ``least`` places or more and their counts; length 0 counts all words."""
    sample = scratch.keep(df.sample(SAMPLE, seed=1), "sample")
    size = sample.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // 4  # a bit for each word or so
    proposals = nothing = Proposals(np.zeros(min(BITS, 1 << max(6, int(size).bit_length())) // 64, np.uint64), 0)
    for known in (min(2, longest), longest):  # phrases of three words or more are few once their pairs are known
        if known > proposals.known:
            proposed = hashed_counts(sample, known, proposals).where(F.col("count") >= max(1, int(least * SAMPLE * LOWERED)))
            proposals = propose(scratch.keep(proposed, f"proposed-{known}"), proposals, known)
    found = scratch.keep(hashed_counts(df, longest, proposals).where(F.col("count") >= least), "found")
    closed = propose(found, proposals, longest)
    if (closed.bits != proposals.bits).any():
        # What the first pass has not counted is taken for frequent, so this pass reaches all that was missed.
        missed = hashed_counts(df, longest, closed, proposals).where(F.col("count") >= least)
        found = found.unionByName(scratch.keep(missed, "missed"))
    return add_words(found, df, longest, nothing, scratch).select("lang", "length", "phrase", F.col("count").alias("a"))


def subphrases(phrase: Column, length: Column) -> Column:
    """All phrases of two words or more inside one of three or more."""
    words = F.split(phrase, " ")
    return F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda n: F.transform(
        F.sequence(F.lit(1), length - n + 1), lambda start: F.array_join(F.slice(words, start, n), " "))))


def mine_phrases(df: DataFrame, text: str, lang: str, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase has 2 to ``longest`` words of one piece of text; pieces end at
    punctuation and line ends, and case doesn't matter for A-Z.  Its score is
    1000 times its count over the count that chance gives if the phrase is cut
    in two, at the cut where that is least.  A phrase that only ever occurs
    inside a longer one is left out.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its places), ``l``
    and ``r`` (places of the two parts), ``n`` (all words of the language) and
    ``score``.  Equal scores are ordered by ``a``, then by phrase.  Null texts
    have no words, a null language is ``und``, and repeated rows count each
    time.  Without frequent phrases the result is empty.
    """
    scratch = Scratch(df.sparkSession, "phrases")
    rows = df.where(F.length(text) > 0).select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    found = scratch.keep(frequent_phrases(rows, least, longest, scratch), "frequent")
    known, several = found.where("length > 0").select("lang", "phrase", "a"), found.where("length > 1")
    inside = (found.where("length > 2").select("lang", "a", F.explode(subphrases(F.col("phrase"), F.col("length"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("a")))  # as frequent as the phrase itself: never without the longer one
    alone = several.join(inside, ["lang", "phrase", "a"], "left_anti")
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - length)").alias("rest"))
    wide = "CAST({} AS DECIMAL(19, 0))"
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .join(F.broadcast(found.where("length = 0").select("lang", F.col("a").alias("n"))), "lang")  # a row for each language
              .withColumn("score", F.expr(f"1000 * {wide.format('a')} * {wide.format('n')} div ({wide.format('l')} * {wide.format('r')})")))
    best = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
