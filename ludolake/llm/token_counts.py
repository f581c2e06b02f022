"""Exact token counts of whole texts without moving a single word between machines.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each one
alone, so a text's count is the sum of its pre-tokens' lengths.  Two tiers give
those lengths inside the task that reads the text: a broadcast table of the
frequent pre-tokens, and a bounded cache per worker that encodes what the table
misses.
"""

from __future__ import annotations

import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludolake.llm.tables import Recent, map_batches

#: How byte-level BPE splits a text into pre-tokens.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Scripts whose characters every Unicode version classes alike; others are left to the tokenizer's own split.
SETTLED = re.compile("[\x00-ԯḀ-῿‐-‧぀-ゖ一-龥]*")

#: A chunk ends where white space follows other characters, as does a pre-token.
CHUNK = re.compile(r"\s*\S+|\s+")
SPACES = re.compile(r"\s\s")
#: Separators that only Python counts as white space.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def split_chunks(text: str) -> list[str]:
    """Cut a text into chunks that hold whole pre-tokens; joined, they are the text."""
    if any(s in text for s in SEPARATORS):
        return regex.findall(SPLIT, text)
    if SPACES.search(text):
        return CHUNK.findall(text)
    first, *rest = text.split(" ")
    return [*[first] * bool(first), *map(" ".__add__, rest)]


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def frequent_lengths(tokenizer_json: str, most: int = 50_000) -> dict[str, int]:
    """Token counts of the ``most`` most frequent pre-tokens.

    A BPE vocabulary lists what was frequent where it was trained, the most
    frequent first; its entries that the split leaves whole are the frequent
    pre-tokens.  Their lengths come from the tokenizer itself.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = sorted(tokenizer.get_vocab(with_added_tokens=False).items(), key=lambda entry: entry[1])[:most]
    spelled = {c: b for b, c in byte_alphabet().items()}
    words = []
    for token, _ in vocabulary:
        try:
            word = bytes(map(spelled.__getitem__, token)).decode("utf-8")
        except UnicodeDecodeError:  # part of a character
            continue
        if SETTLED.fullmatch(word) and len(regex.findall(SPLIT, word)) == 1:
            words.append(word)
    return {word: len(e) for word, e in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True)}


class TokenLengths:
    """Token counts of texts; what the table of frequent pre-tokens lacks is encoded once and kept for a while."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int], limit: int = 500_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.frequent = frequent
        self.split = regex.compile(SPLIT).findall
        self.alphabet = byte_alphabet()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words, self.chunks = Recent(self._word, limit), Recent(self._chunk, limit)

    def _word(self, word: str) -> int:
        return len(self.model.tokenize(word.encode().decode("latin-1").translate(self.alphabet)))

    def _chunk(self, chunk: str) -> int:
        if (n := self.frequent.get(chunk)) is not None:
            return n
        if not SETTLED.fullmatch(chunk):
            return len(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return sum(self.frequent.get(word) or self.words[word] for word in self.split(chunk))

    def count(self, text: str) -> int:
        """The tokens of one whole text."""
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.chunks.__getitem__, split_chunks(text)))


_worker: dict[int, TokenLengths] = {}


def count_tokens(df: DataFrame, key: str, text: str, tokenizer_json: bytes, context: int = 512) -> DataFrame:
    """Per row: the key, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``context`` (``over_limit``).

    Counts equal those of the tokenizers library on the whole text, without
    begin and end tokens; strings of special tokens inside a text count as that
    library counts them.  A null text counts as empty.  Every row gives one row,
    repeated keys included.
    """
    source = tokenizer_json.decode("utf-8")
    shared = df.sparkSession.sparkContext.broadcast((source, frequent_lengths(source)))
    of = hash(source)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if of not in _worker:
            _worker.clear()
            _worker[of] = TokenLengths(*shared.value)
        lengths = _worker[of]
        n = pa.array([lengths.count(t.as_py() or "") for t in batch.column(2)], pa.int64())
        return pa.record_batch([batch.column(0), batch.column(1), n], ["record", "n_bytes", "n_tokens"])

    kind = df.schema[key].dataType.simpleString()
    body = F.coalesce(F.col(text), F.lit(""))
    counted = map_batches(df.select(F.col(key).alias("record"), F.octet_length(body).cast("long").alias("n_bytes"), body.alias("text")),
                          count, f"record {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("record").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
