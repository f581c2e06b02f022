"""Byte-level BPE encoding and decoding by recursive SQL inside each task.

The words of a batch that its worker has not met yet become token-position rows
of a DuckDB table in memory.  A recursive query joins them with the merge table
and contracts pairs until none is left; ordered aggregation then gives each
word's ids and, from the ids, its bytes.

A long word is cut into overlapping windows, which are encoded like words.  Two
windows that share a token at the same place fit together there: whether a pair
of tokens stays apart depends on these two tokens alone, and every pair of the
joined sequence stands in one of the windows.  Windows that share no token are
joined to a larger one and encoded again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from importlib import resources
from itertools import accumulate, chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.tables import map_batches
from ludolake.llm.token_counts import SPLIT, split_chunks

#: Words encoded by one query, the bytes beyond which a word counts as long, and the distance of its windows.
WORDS, LONG, STRIDE = 25_000, 60, 32


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids, from a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file.splitlines() if line)}


class SqlBpe:
    """Encodes and decodes words with a merge table; keeps about ``limit`` recent words and as many chunks."""

    def __init__(self, file: bytes, limit: int = 200_000):
        self.ranks, self.limit = read_ranks(file), limit
        pairs = np.array([(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items() for i in range(1, len(t))
                          if t[:i] in self.ranks and t[i:] in self.ranks], np.int32)
        undercut = np.zeros(max(self.ranks.values()) + 1, bool)
        for side in (0, 1):
            undercut[pairs[pairs[:, 2] < pairs[:, side], side]] = True
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", {"l": pairs[:, 0], "r": pairs[:, 1], "merged": pairs[:, 2], "undercut": undercut[pairs[:, 2]]})
        self._table("vocabulary", {"token": np.fromiter(self.ranks.values(), np.int32), "hex": [t.hex() for t in self.ranks]})
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.queries = [resources.files("ludolake.llm").joinpath(f"{name}.sql").read_text() for name in ("contract_pairs", "contract_runs")]
        self.sizes = {str(rank): len(token) for token, rank in self.ranks.items()}
        #: Number of tokens, ids in decimal and decoded bytes.
        self.words: dict[str, tuple[int, str, bytes]] = {}
        self.chunks: dict[str, tuple[int, str, bytes]] = {}
        self.older_words, self.older_chunks = {}, {}
        self.split = regex.compile(SPLIT).findall

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, tuple[int, str, bytes]]:
        """Encode pieces of any length by SQL."""
        done = {}
        for long, query in enumerate(self.queries):
            some = [p for p in pieces if (len(p) > LONG) == bool(long)]
            for at in range(0, len(some), WORDS):
                part = some[at:at + WORDS]
                sizes = np.fromiter(map(len, part), np.int32, len(part))
                starts = np.cumsum(sizes) - sizes
                self._table("start", {"word": np.repeat(np.arange(len(part), dtype=np.int32), sizes),
                                      "pos": np.arange(sizes.sum(), dtype=np.int32) - np.repeat(starts, sizes).astype(np.int32),
                                      "token": self.of_byte[np.frombuffer(b"".join(part), np.uint8)]})
                for word, *found in self.db.execute(query).fetchall():
                    done[part[word]] = tuple(found)
        return done

    def _encode_long(self, words: list[bytes]) -> Iterator[tuple[bytes, tuple[int, str, bytes]]]:
        """Encode overlapping windows of long words and join them where they share a token."""
        cut = {word: [(at, min(at + LONG, len(word))) for at in range(0, len(word) - LONG + STRIDE, STRIDE)] for word in words}
        known: dict[bytes, tuple[int, str, bytes]] = {}
        while cut:
            known |= self._encode_pieces(list({word[a:b] for word, windows in cut.items() for a, b in windows} - known.keys()))
            for word, windows in list(cut.items()):
                found = []
                for a, b in windows:
                    ids = known[word[a:b]][1].split(",")
                    found.append(dict(zip(accumulate((self.sizes[i] for i in ids), initial=a), ids, strict=False)))
                shared = [next((at for at, token in right.items() if left.get(at) == token), None) for left, right in pairwise(found)]
                if None in shared:
                    cut[word] = self._widen(windows, shared)
                    continue
                ids, decoded = [], []
                for (a, b), tokens, first, last in zip(windows, found, [0, *shared], [*shared, len(word)], strict=True):
                    ids += [token for at, token in tokens.items() if first <= at < last]
                    decoded.append(known[word[a:b]][2][first - a:last - a])
                yield word, (len(ids), ",".join(ids), b"".join(decoded))
                del cut[word]

    @staticmethod
    def _widen(windows: list[tuple[int, int]], shared: list[int | None]) -> list[tuple[int, int]]:
        """Join each window that does not fit the next one with what follows, to at least twice its length."""
        wider, i = [], 0
        while i < len(windows):
            a, b = windows[i]
            if i < len(shared) and shared[i] is None:
                least = a + 2 * (b - a)
                while i + 1 < len(windows) and b < least:
                    i += 1
                    b = windows[i][1]
            wider.append((a, b))
            i += 1
        return wider

    def encode(self, texts: list[str]) -> list[tuple[int, str, bytes]]:
        """Per text: number of tokens, ids in decimal joined by commas, and the bytes that the ids stand for."""
        # Two generations: what is used again stays, so rare words cannot drive out frequent ones.
        if len(self.chunks) > self.limit:
            self.chunks, self.older_chunks = {}, self.chunks
        if len(self.words) > self.limit:
            self.words, self.older_words = {}, self.words
        cut = [split_chunks(text) for text in texts]
        new = {}
        for chunk in set().union(*cut) - self.chunks.keys():
            if chunk in self.older_chunks:
                self.chunks[chunk] = self.older_chunks[chunk]
            else:
                new[chunk] = self.split(chunk)
        unknown = []
        for word in {word for words in new.values() for word in words} - self.words.keys():
            rank = self.ranks.get(spelled := word.encode())
            if word in self.older_words:
                self.words[word] = self.older_words[word]
            elif rank is None:
                unknown.append(word)
            else:  # a word that is a token is never taken apart
                self.words[word] = (1, str(rank), spelled)
        pieces = {word.encode(): word for word in unknown}
        for piece, found in chain(self._encode_pieces([p for p in pieces if len(p) <= LONG]).items(),
                                  self._encode_long([p for p in pieces if len(p) > LONG])):
            self.words[pieces[piece]] = found
        for chunk, words in new.items():
            self.chunks[chunk] = self._join([self.words[w] for w in words])
        return [self._join([self.chunks[c] for c in chunks]) for chunks in cut]

    @staticmethod
    def _join(parts: list[tuple[int, str, bytes]]) -> tuple[int, str, bytes]:
        if len(parts) == 1:
            return parts[0]
        counts, ids, spelled = zip(*parts, strict=True) if parts else ((), (), ())
        return sum(counts), ",".join(ids), b"".join(spelled)


_worker: dict[str, SqlBpe] = {}
#: Characters of text encoded together; bounds a worker's memory whatever the batch.
TOGETHER = 4_000_000


def encode_and_decode(df: DataFrame, key: str, text: str, rank_file: bytes, digests: bool = False) -> DataFrame:
    """Per row: the key, ``n_tokens``, ``ids`` (decimal, joined by commas) and ``decoded`` (bytes).

    With ``digests``, ``ids`` and ``decoded`` are their SHA-256 in lower-case
    hex.  No special tokens are added or recognised.  A null text counts as
    empty, which has no tokens; repeated rows each give a row.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)
    name = hashlib.sha256(rank_file).hexdigest()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if name not in _worker:
            _worker.clear()
            _worker[name] = SqlBpe(shared.value)
        counts, ids, decoded, part, size = [], [], [], [], 0
        for i, value in enumerate(batch.column(1), 1):
            part.append(value.as_py() or "")
            size += len(part[-1])
            if size >= TOGETHER or i == batch.num_rows:
                for n, found, spelled in _worker[name].encode(part):
                    counts.append(n)
                    ids.append(hashlib.sha256(found.encode()).hexdigest() if digests else found)
                    decoded.append(hashlib.sha256(spelled).hexdigest() if digests else spelled)
                part, size = [], 0
        return pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                pa.array(decoded, pa.string() if digests else pa.binary())], ["record", "n_tokens", "ids", "decoded"])

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(F.col(key).alias("record"), F.col(text).alias("text")), run,
                       f"record {kind}, n_tokens long, ids string, decoded {'string' if digests else 'binary'}").withColumnRenamed("record", key)
