"""Packing tokenized documents into training windows by minimum bin slack.

Every document is cut into full windows and one remainder.  What is left to
decide depends only on how many remainders have each length: a table of at most
one row per length, however many documents there are.  For one window at a
time, a subset-sum over a bitset finds the multiset of those lengths that comes
closest to the window's capacity.  A multiset found once is used as often as the
counts allow, so each one uses up a length and there are at most as many
multisets as lengths.
"""

from __future__ import annotations

import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludolake.llm.tables import Recent, Scratch, map_batches, number_rows
from ludolake.llm.token_counts import SEPARATORS, byte_alphabet

#: Lower-case Latin words, which the tokenizer's normalisation leaves as they are.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
#: A word with its first letter in either case and one mark after it.
WORD_AND_MARK = re.compile("([A-Za-zÀ-ÖØ-öø-ÿß][a-zß-öø-ÿ]*)([.,]?)")


class TextIds:
    """Token ids of texts as 32-bit little-endian bytes; chunks between white space are encoded once and kept for a while.

    For tokenizers that drop white space and never join what it separates.
    """

    def __init__(self, tokenizer_json: str, limit: int = 500_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        # Special tokens, and the separators that only Python counts as white space: the library takes the text whole.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + list(SEPARATORS)
        self.words, self.chunks = Recent(self._word, limit), Recent(self._chunk, limit)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        if not PLAIN_WORD.fullmatch(word):
            return self._whole(word)
        return array("I", [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.alphabet))]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        parts = WORD_AND_MARK.fullmatch(chunk)
        if not parts:
            return self._whole(chunk)
        word, mark = parts.groups()
        return self.words[word[0].lower() + word[1:]] + (self.words[mark] if mark else b"")

    def encode(self, text: str) -> bytes:
        """The ids of one whole text."""
        if any(s in text for s in self.special):
            return self._whole(text)
        return b"".join(map(self.chunks.__getitem__, text.split()))


_worker: dict[int, TextIds] = {}


def cut_documents(df: DataFrame, key: str, text: str, tokenizer_json: bytes, window: int, end_id: int,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it into full windows and one remainder.

    One row per piece: the key, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``ids`` (with ``keep_ids``), and ``task`` and ``nth``, which
    number the pieces of each length within the task that made them.
    """
    source = df.sparkSession.sparkContext.broadcast(tokenizer_json.decode("utf-8"))
    of, end = hash(tokenizer_json), np.asarray([end_id], "<u4").tobytes()
    width = 4 * window

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        if of not in _worker:
            _worker.clear()
            _worker[of] = TextIds(source.value)
        texts = _worker[of]
        rows, starts, lengths, sums, totals, ids = array("q"), array("q"), array("q"), array("q"), array("q"), []
        for i, value in enumerate(batch.column(1)):
            tokens = texts.encode(value.as_py() or "") + end
            for at in range(0, len(tokens), width):
                piece = tokens[at:at + width]
                rows.append(i)
                starts.append(at // 4)
                lengths.append(len(piece) // 4)
                sums.append(zlib.crc32(piece))
                totals.append(len(tokens) // 4)
                if keep_ids:
                    ids.append(piece)
        columns = {"record": batch.column(0).take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()),
                   "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                   "doc_tokens": pa.array(totals, pa.int64()), "task": pa.array([TaskContext.get().partitionId()] * len(rows), pa.int64())}
        if keep_ids:
            columns["ids"] = pa.array(ids, pa.binary())
        return pa.RecordBatch.from_pydict(columns)

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(F.col(key).alias("record"), F.col(text).alias("text")), cut,
                       f"record {kind}, start long, length long, ids_crc32 long, doc_tokens long, task long"
                       + ", ids binary" * keep_ids)


def closest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is closest to ``capacity`` without passing it.

    Bit s of the set is 1 once some multiset sums to s.  Counts are added in
    powers of two, so a length with any number of pieces takes few steps.  The
    sets before each step are kept; walking back through them tells which steps
    make up the best sum.  Long lengths come first: of two fillings as good, the
    one with the longer pieces wins, which keeps short pieces for later windows.
    """
    reachable, steps, full = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], capacity // length), 1
        while left > 0:
            copies = min(copies, left)
            grown = (reachable | reachable << (length * copies)) & full
            if grown != reachable:
                steps.append((length, copies, reachable))
                reachable = grown
            left -= copies
            copies *= 2
        if reachable >> capacity & 1:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_windows(counts: dict[int, int], window: int) -> np.ndarray:
    """Where the pieces of each length go.

    Rows of (length, first piece, pieces per window, first window, offset of the
    first such piece in its window), sorted by length and first piece.
    """
    left, used, plan, windows = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = closest_filling(left, window)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], n, windows, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += length * n
            if not left[length]:
                del left[length]
        windows += times
    return np.asarray(sorted(plan), np.int64).reshape(-1, 5)


def pack_documents(df: DataFrame, key: str, text: str, tokenizer_json: bytes, window: int = 4096, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Pack all documents into windows of at most ``window`` tokens.

    Per piece: the key, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``doc_tokens`` (with the end
    token), ``sequence_id``, ``offset`` in that window and, with ``keep_ids``, the
    ids.  A null or empty text is its end token alone; repeated rows are packed
    each on their own; an empty table gives no pieces.
    """
    scratch = Scratch(df.sparkSession, "packing")
    pieces = scratch.keep(cut_documents(df, key, text, tokenizer_json, window, end_id, keep_ids)
                          .withColumn("row", F.monotonically_increasing_id()), "pieces")
    # One row per length at most, so this is bounded by the window.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = df.sparkSession.sparkContext.broadcast(plan_windows(counts, window))
    numbered = number_rows(pieces, "length", "task", "row", "nth")

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, nth = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "nth"))
        steps = plan.value
        scale = max(int(steps[:, 1].max()), int(nth.max())) + 1
        step = steps[np.searchsorted(steps[:, 0] * scale + steps[:, 1], length * scale + nth, side="right") - 1]
        turn, place_in = np.divmod(nth - step[:, 1], step[:, 2])
        return (batch.append_column("sequence_id", pa.array(step[:, 3] + turn))
                .append_column("offset", pa.array(step[:, 4] + place_in * length)))

    columns = ["record", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    kinds = dict(pieces.dtypes)
    packed = map_batches(numbered.select(*columns, "nth"), place,
                         ", ".join(f"{c} {kinds[c]}" for c in columns) + ", nth long, sequence_id long, offset long")
    return packed.select(F.col("record").alias(key), *columns[1:5], "sequence_id", "offset", *columns[5:])
