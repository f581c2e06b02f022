"""SimHash near-duplicates: 64-bit fingerprints of word shingles that differ in few bits.

Two fingerprints within the radius agree in all but ``radius`` of a few more
blocks of bits, so they meet in the bucket of some pair of equal blocks.  Inside
a bucket, distances are counted bit-sliced: one plane holds the same bit of many
fingerprints, eight comparisons to a byte, and carry-save counters add up the
differing bits of all of them at once.  A batch of comparisons is abandoned as
soon as every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludolake.llm.components import smallest_reachable
from ludolake.llm.tables import Scratch, map_batches

#: Members of a bucket that are compared in one piece; larger buckets are cut, and all pairs of cuts are compared.
CUT = 4096
#: Fingerprints sliced at once, and rows of a large bucket compared with all its members at once.
SLICED, ROWS = 1 << 16, 64


def fingerprint(text: str, shingle: int = 3) -> int:
    """A bit is 1 if more than half of the shingles' XXH64 values (seed 42) have it; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    of, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, SLICED):  # bounded memory for texts of any length
        spans = zip(starts[at:min(n, at + SLICED)].tolist(), ends[at + shingle - 1:at + shingle - 1 + SLICED].tolist() or [len(joined)])
        hashes = np.array([of(joined[a:b], 42) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """Per row: ``record`` (the key) and ``fingerprint`` as a signed long; a null text has no words."""
    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
        return pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["record", "fingerprint"])

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(F.col(key).alias("record"), F.col(text).alias("text")), of, f"record {kind}, fingerprint long")


def bucket_keys(fingerprint: Column, radius: int) -> Column:
    """One key for every two of radius + 2 blocks of bits: two fingerprints within the radius share a key."""
    blocks = radius + 2
    edges = [round(64 * b / blocks) for b in range(blocks + 1)]
    parts = [F.shiftrightunsigned(fingerprint, edges[b]).bitwiseAND(F.lit((1 << (edges[b + 1] - edges[b])) - 1)) for b in range(blocks)]
    return F.array(*[F.xxhash64(F.lit(i), parts[a], parts[b]) for i, (a, b) in enumerate(combinations(range(blocks), 2))])


def within_radius(differences: Iterable[np.ndarray], wanted: np.ndarray, radius: int) -> np.ndarray | None:
    """Bits of the ``wanted`` comparisons whose distance is at most ``radius``; None if there are none.

    ``differences`` gives one plane after the other, with a 1 where the two
    fingerprints of a comparison differ.  The counters start at a value that
    makes the radius plus one overflow, and an overflow is final.
    """
    digits = (radius + 1).bit_length() if (radius + 1) & radius else radius.bit_length()
    start = (1 << digits) - (radius + 1)
    counters = [np.full_like(wanted, 255 if start >> d & 1 else 0) for d in range(digits)]
    near = wanted.copy()
    for n, carry in enumerate(differences, 1):
        for counter in counters:
            up = counter & carry
            counter ^= carry
            carry = up
        near &= ~carry
        if n % 8 == 0 and not near.any():
            return None
    return near


def join_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of linked members; every member then points to the smallest of its tree."""
    while True:
        a, b = roots[left], roots[right]
        if (a == b).all():
            return roots
        low = np.minimum(a, b)
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def near_roots(values: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For consecutive groups of fingerprints, the smallest index each member reaches by links inside its group."""
    roots = np.arange(len(values))
    if not len(values):
        return roots
    bits = np.ascontiguousarray(np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T)
    ends = np.cumsum(sizes)
    small = sizes <= ROWS
    # Large groups: some members as rows against all members at once.
    for end, size in zip(ends[~small].tolist(), sizes[~small].tolist()):
        own = bits[:, end - size:end]
        planes = np.packbits(own, axis=1)
        for at in range(0, size, ROWS):
            flips = own[:, at:at + ROWS, None] * np.uint8(255)
            wanted = np.broadcast_to(np.packbits(np.ones(size, np.uint8)), (flips.shape[1], planes.shape[1])).copy()
            near = within_radius((planes[b] ^ flips[b] for b in range(64)), wanted, radius)
            if near is not None:
                row, member = np.nonzero(np.unpackbits(near, axis=1, count=size))
                roots = join_roots(roots, row + end - size + at, member + end - size)
    # Small groups: every member against the one ``step`` places on, for all groups at once.
    left = np.repeat(np.where(small, ends, 0), sizes) - np.arange(len(values)) - 1  # members after this one in its group
    for step in range(1, int(sizes[small].max(initial=1))):
        at = np.flatnonzero(left >= step)
        if len(at):
            near = within_radius((np.packbits(plane[at] ^ plane[at + step]) for plane in bits), np.packbits(np.ones(len(at), np.uint8)), radius)
            if near is not None:
                hit = at[np.unpackbits(near, count=len(at)) == 1]
                roots = join_roots(roots, hit, hit + step)
    return roots


def fingerprint_links(fingerprints: DataFrame, radius: int, scratch: Scratch) -> DataFrame:
    """Links (``u``, ``v``) that connect all distinct fingerprints within ``radius`` bits of each other.

    Members of a bucket that reach each other are linked to the smallest of
    them, so the links grow with the fingerprints and not with their pairs.
    """
    members = scratch.keep(fingerprints.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), radius)).alias("bucket")), "buckets")
    shared = (members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
              .select("bucket", F.ceil(F.col("n") / CUT).cast("int").alias("cuts")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("cut")), F.col("cuts")).cast("int")
    pieces = (members.join(shared, "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
              .groupBy("bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
              .agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def link(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(0)
        values, sizes = lists.flatten().to_numpy().view(np.uint64), np.diff(lists.offsets.to_numpy())
        first, u, v = 0, [], []
        slabs = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICED, append=-1)) + 1
        for a, b in zip([0, *slabs[:-1].tolist()], slabs.tolist()):
            part = np.ascontiguousarray(values[first:first + sizes[a:b].sum()])
            first += len(part)
            roots = near_roots(part, sizes[a:b], radius)
            linked = np.flatnonzero(roots != np.arange(len(part)))
            u.append(part[linked])
            v.append(part[roots[linked]])
        return pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in (u, v)], ["u", "v"])

    return map_batches(pieces, link, "u long, v long")


def group_near_duplicates(df: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per row: the key, ``fingerprint`` (signed long) and ``component_id``, the smallest key reachable by links.

    Texts link when their fingerprints differ in at most ``radius`` bits; texts
    without words share the fingerprint 0 and link like any other.  Rows with a
    null key take part; a group has a null id only if all its keys are null.
    """
    scratch = Scratch(df.sparkSession, "simhash")
    marked = scratch.keep(add_fingerprints(df, key, text, shingle), "fingerprints")
    distinct = scratch.keep(marked.groupBy("fingerprint").agg(F.min("record").alias("least")), "distinct")
    reached = smallest_reachable(fingerprint_links(distinct, radius, scratch), scratch)
    rooted = (distinct.join(reached, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("record").alias(key), "fingerprint", "component_id")


def keep_one_of_each(df: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows, with all their columns, without near-duplicates: the smallest key of each group stays.

    A null key sorts first.  Rows with equal keys are told apart by their text,
    and of rows equal in both one stays.
    """
    own = df.select(F.struct(F.col(key).alias("key"), F.xxhash64(key, text).alias("hash")).alias("own"), F.struct(*df.columns).alias("row"))
    grouped = group_near_duplicates(own.select("own", F.col("row")[text].alias("text")), "own", "text", shingle, radius)
    first = grouped.where(F.col("own") == F.col("component_id")).select("own").distinct()
    copy = F.row_number().over(Window.partitionBy("own").orderBy(F.lit(1)))
    return own.join(first, "own").withColumn("copy", copy).where("copy = 1").select(*[F.col("row")[c].alias(c) for c in df.columns])
