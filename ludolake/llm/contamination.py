"""Benchmark passages in training documents, found word for word.

Each task turns its documents, shard by shard, into a suffix array over words:
all places of the shard in the order of the text that follows them.  The texts
from a place of a benchmark item on form a suffix too; a binary search narrows
the suffix array word by word to the places that go on like it.  That gives all
places of a window of words, and the longest verbatim match and where it is.

Benchmarks are read in blocks of bounded size, with one pass over the documents
for each; only one that exceeds ``BLOCK`` bytes takes more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.tables import Scratch, map_batches

#: Bytes of benchmark text that tasks hold at once, and of documents in one suffix array (a longer text has its own).
BLOCK, SHARD = 1 << 24, 1 << 24
#: Lower-cases A-Z; other ASCII but digits and letters becomes a space.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
PAIRS = 1 << 24


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Places of ``letters`` in the order of what follows them, by doubling the length that is sorted."""
    rank, length, n = letters.astype(np.int64), 1, len(letters)
    while True:
        order = np.argsort(rank, kind="stable")
        found = rank[order]
        dense = np.concatenate(([0], np.cumsum(found[1:] != found[:-1])))
        if dense[-1] == n - 1:
            return order
        rank[order] = dense * (n + 1)
        rank[:-length] += rank[length:] // (n + 1) + 1
        length *= 2


class Shard:
    """Documents as a suffix array over the words that can be part of a match."""

    def __init__(self, texts: list[bytes | None], passages: Passages):
        words, self.n_words = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = text.translate(WORDS).split() if text else []
            self.n_words[i] = len(own)
            words.append(np.fromiter(map(passages.vocabulary.get, own, repeat(0)), np.int32, len(own)))
        ids, self.ends = np.concatenate([*words, np.zeros(1, np.int32)]), np.cumsum(self.n_words)
        # Only runs of words whose neighbours stand side by side in the benchmark, too, can match.
        linked = passages.pairs[pair(ids[:-1], ids[1:])] & (ids[:-1] > 0) & (ids[1:] > 0)
        linked[self.ends[:-1][self.ends[:-1] > 0] - 1] = False
        run = np.concatenate(([0], np.cumsum(~linked)))
        kept = np.flatnonzero((ids > 0) & (np.bincount(run)[run] >= passages.least))
        # A break, smaller than any word and unlike any other break, ends each run.
        breaks = np.concatenate((np.diff(run[kept]) > 0, [True])) if len(kept) else np.zeros(0, bool)
        at = np.arange(len(kept)) + np.cumsum(breaks) - breaks
        self.words = np.zeros(len(kept) + int(breaks.sum()), np.int32)
        self.words[at] = ids[kept]
        self.places = np.zeros(len(self.words), np.int64)
        self.places[at] = kept
        letters = self.words.astype(np.int64) + len(self.words)
        letters[self.words == 0] = np.arange(int(breaks.sum()))
        self.order = suffix_array(letters) if len(letters) else letters

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray, above: bool) -> np.ndarray:
        """First place of each range whose word at ``depth`` isn't below ``word`` (with ``above``: is above it)."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = self.words[self.order[np.where(open_, middle, 0)] + np.where(open_, depth, 0)]
            more = open_ & ((found <= word) if above else (found < word))
            low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
        return low

    def search(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per suffix of the benchmark: the range that begins with its window (empty if none), its longest match and a place of it."""
        n = len(passages.starts)
        first, last, longest, where = (np.zeros(n, np.int64) for _ in range(4))
        live, low, high, depth = np.arange(n if len(self.order) else 0), np.zeros(n, np.int64), np.full(n, len(self.order)), 0
        while len(live):
            word = passages.words[passages.starts[live] + depth]
            lower = self._bound(low, high, depth, word, above=False)
            upper = self._bound(lower, high, depth, word, above=True)
            on = (lower < upper) & (word > 0)
            live, low, high, depth = live[on], lower[on], upper[on], depth + 1
            longest[live], where[live] = depth, self.places[self.order[low]]
            whole = passages.widths[live] == depth
            first[live[whole]], last[live[whole]] = low[whole], high[whole]
        return first, last, longest, where

    def hits(self, passages: Passages) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Word places of the shard that lie in a window, and the items with windows in each document that has any."""
        first, last, _, _ = self.search(passages)
        found = np.flatnonzero(last > first)
        if not len(found):
            return np.zeros(0, np.int64), {}
        # Equal windows of several items have equal ranges, which count once.
        ranges, group = np.unique(np.stack([first[found], passages.widths[found]]), axis=1, return_inverse=True)
        owners: list[set[str]] = [set() for _ in range(ranges.shape[1])]
        for own, item in zip(group.ravel().tolist(), passages.items[found].tolist()):
            if passages.names[item] is not None:
                owners[own].add(passages.names[item])
        sizes = np.zeros(ranges.shape[1], np.int64)
        sizes[group.ravel()] = (last - first)[found]
        of = np.repeat(np.arange(len(sizes)), sizes)
        starts = self.order[np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + ranges[0][of]]
        covered = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + ranges[1][of], -1)
        documents = np.searchsorted(self.ends, self.places[starts], "right")
        items: dict[int, set[str]] = {}
        for pair_ in np.unique(documents * len(sizes) + of).tolist():
            items.setdefault(pair_ // len(sizes), set()).update(owners[pair_ % len(sizes)])
        return self.places[np.flatnonzero(np.cumsum(covered) > 0)], items


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) * 1_000_003 + right) % PAIRS


class Passages:
    """Benchmark items as suffixes: each place from which a whole window of the item follows."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        words, starts, widths, owners = [], [], [], []
        for item, (_, text) in enumerate(items):
            own = text.encode().translate(WORDS).split()
            width = min(window, len(own))
            for start in range(len(own) - width + 1 if own else 0):
                starts.append(len(words) + start)
                widths.append(width)
                owners.append(item)
            words += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in own]
            words.append(0)
        self.words, self.starts, self.widths, self.items = (np.array(x, np.int64) for x in (words, starts, widths, owners))
        self.least = min(widths, default=window)
        self.pairs = np.zeros(PAIRS, bool)
        if words:
            self.pairs[pair(self.words[:-1], self.words[1:])] = True


def blocks(items: DataFrame, name: str, text: str, window: int) -> Iterator[Passages]:
    """The benchmark in parts of at most ``BLOCK`` bytes, or of one item; one part at least."""
    rows, size, made = [], 0, False
    for r in items.where(F.length(text) > 0).select(F.col(name).cast("string").alias("name"), F.col(text).alias("text")).toLocalIterator():
        if rows and size + len(r["text"]) > BLOCK:
            yield Passages(rows, window)
            rows, size, made = [], 0, True
        rows.append((r["name"], r["text"]))
        size += len(r["text"])
    if rows or not made:
        yield Passages(rows, window)


def shards(texts: pa.Array, passages: Passages) -> Iterator[tuple[int, Shard]]:
    """Suffix arrays over the texts in order, each with the row of its first text."""
    texts = texts.cast(pa.binary())
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SHARD
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield a, Shard(texts.slice(a, b - a).to_pylist(), passages)


def find_passages(df: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str, window: int = 10) -> DataFrame:
    """Per row: its key, ``n_words``, ``spans`` (stretches of words inside benchmark windows) and ``items`` (ids, as text, with such windows).

    A window is ``window`` words in a row of an item; a shorter item is one
    window.  Words are runs of letters, digits and non-ASCII signs, and case
    doesn't matter for A-Z.  Null and empty texts have no words, and items
    without words match nothing.  An item without an id is found but not listed;
    repeated rows and null keys are treated like others.  Without documents the
    result is empty; without items nothing is found.
    """
    kind = df.schema[key].dataType.simpleString()
    found = "n_words long, spans array<struct<start: long, length: long>>, items array<string>"
    rows = df.select(F.col(key).alias("record"), F.col(text).alias("text"), *[F.lit(None).cast(t).alias(c) for c, t in (
        ("n_words", "long"), ("spans", "array<struct<start: long, length: long>>"), ("items", "array<string>"))])
    scratch = Scratch(df.sparkSession, "passages")
    for number, passages in enumerate(blocks(items, item, item_text, window)):
        if number:
            rows = scratch.keep(rows, f"pass-{number}")
        rows = _add_found(rows, passages, f"record {kind}, text string, {found}")
    return rows.select(F.col("record").alias(key), "n_words", "spans", "items")


def _add_found(rows: DataFrame, passages: Passages, schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(passages)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, spans, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
        for row, shard in shards(batch.column(1), shared.value):
            places, own = shard.hits(shared.value)
            documents = np.searchsorted(shard.ends, places, "right")
            for document, names in own.items():
                hit = places[np.searchsorted(documents, document):np.searchsorted(documents, document, "right")] - (shard.ends - shard.n_words)[document]
                before = [np.arange(s["start"], s["start"] + s["length"]) for s in spans[row + document] or []]
                hit = np.unique(np.concatenate([hit, *before]))
                cuts = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
                spans[row + document] = [{"start": int(s), "length": int(n)} for s, n in zip(hit[cuts], np.diff(cuts, append=len(hit)))]
                items[row + document] = sorted(names.union(items[row + document] or []))
            n_words.append(shard.n_words)
        spans, items = ([x or [] for x in column] for column in (spans, items))
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(np.concatenate(n_words)), pa.array(spans, batch.schema.field(3).type),
                                pa.array(items, batch.schema.field(4).type)], batch.schema.names)

    return map_batches(rows, find, schema)


def drop_contaminated(df: DataFrame, text: str, items: DataFrame, item_text: str, window: int = 10) -> DataFrame:
    """The rows, with all their columns, whose text holds no window of the benchmark; null texts stay."""
    for passages in blocks(items, item_text, item_text, window):
        df = _keep_clean(df, text, passages)
    return df


def _keep_clean(df: DataFrame, text: str, passages: Passages) -> DataFrame:
    shared, at = df.sparkSession.sparkContext.broadcast(passages), df.columns.index(text)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        clean = np.ones(batch.num_rows, bool)
        for row, shard in shards(batch.column(at), shared.value):
            clean[[row + document for document in shard.hits(shared.value)[1]]] = False
        return batch.filter(pa.array(clean))

    return map_batches(df, keep, df.schema)


def longest_matches(df: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str, window: int = 10) -> DataFrame:
    """Per benchmark item with a window in any document: its longest verbatim passage there, and one place of it.

    Columns: ``item`` (id as text), ``length`` in words, ``item_start``, the key
    of the document and ``start`` in it, both counted in words from 0.
    """
    rows = df.select(F.col(key).alias("record"), F.col(text).alias("text"))
    best = None
    for passages in blocks(items, item, item_text, window):
        found = _longest(rows, passages, df.schema[key].dataType.simpleString())
        best = found if best is None else best.unionByName(found)
    order = F.struct("length", -F.col("item_start"), "record", -F.col("start"))
    return (best.groupBy("item").agg(F.max_by(F.struct("length", "item_start", "record", "start"), order).alias("best"))
            .select("item", "best.length", "best.item_start", F.col("best.record").alias(key), "best.start"))


def _longest(rows: DataFrame, passages: Passages, kind: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(passages)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        items, out = shared.value, []
        begins = np.concatenate(([0], np.flatnonzero(items.words == 0) + 1))
        for row, shard in shards(batch.column(1), items):
            _, _, longest, where = shard.search(items)
            for j in np.flatnonzero(longest >= items.widths).tolist():
                document = int(np.searchsorted(shard.ends, where[j], "right"))
                out.append((items.names[items.items[j]], int(longest[j]), int(items.starts[j] - begins[items.items[j]]), row + document,
                            int(where[j] - (shard.ends - shard.n_words)[document])))
        names, lengths, starts, documents, places = zip(*out) if out else [[]] * 5
        return pa.record_batch([pa.array(names, pa.string()), pa.array(lengths, pa.int64()), pa.array(starts, pa.int64()),
                                batch.column(0).take(pa.array(documents, pa.int64())), pa.array(places, pa.int64())],
                               ["item", "length", "item_start", "record", "start"])

    return map_batches(rows, find, f"item string, length long, item_start long, record {kind}, start long")
