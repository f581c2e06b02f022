"""Lines that recur across documents, found as log templates and dropped.

Boilerplate repeats with small changes: a date, a number, a name.  As in log
parsing, a tree of fixed depth sorts lines by their number of words and their
leading words; inside a leaf, places whose words vary become variable fields.
What remains fixed is the line's template, and templates that recur in many
documents are dropped.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.components import smallest_reachable
from ludolake.llm.tables import Scratch

#: Stands for a word with a digit in it: dates, amounts, counters, versions.
FIELD = "<*>"
#: Share of common word pairs from which two texts are near-copies; buckets of a text, and hashes that must agree for one.
ALIKE, BANDS, BAND = 0.8, 10, 3


#: The last bits of a leaf hold the line's number of words, up to this one.
MOST = 255


def _parsed(text: Column, depth: int, least_words: int) -> Column:
    """Per line: ``words``, with fields masked, and ``leaf``, its place in the tree; null for lines of fewer than ``least_words`` words.

    The leaf follows from the number of words and the leading ones.  Each step is a
    transformation of its own, so that it is evaluated once for a line.
    """
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\r\f\v")))
    masked = F.transform(trimmed, lambda line: F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", FIELD)).otherwise(line))
    counted = F.transform(masked, lambda line: F.struct(line.alias("words"), (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("n")))
    return F.transform(counted, lambda line: F.when((line["n"] >= least_words) & (line["words"] != ""), F.struct(
        line["words"].alias("words"), F.xxhash64(line["n"], F.substring_index(line["words"], " ", depth)).bitwiseAND(F.lit(~MOST))
        .bitwiseOR(F.least(line["n"], F.lit(MOST)).cast("long")).alias("leaf"))))


def near_copies(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Groups of texts (``doc``, ``text``) that have most of their pairs of neighbouring words in common.

    Columns are those of :func:`~ludolake.llm.components.smallest_reachable`.
    The smallest values of the pairs' hashes, each under another mask, sort the
    texts into buckets; within a bucket, each text is compared with the smallest.
    """
    words = F.split(F.trim("text"), r"\s+")
    # Inside an array the words are a variable, so a text is split once.
    pairs = F.array_distinct(F.transform(F.array(words), lambda w: F.transform(w, lambda word, i: F.hash(word, F.get(w, i + 1))))[0])
    texts = scratch.keep(texts.select("doc", pairs.alias("pairs")), "pairs")
    draw = random.Random(3)
    least = [F.min(F.col("pair").bitwiseXOR(F.lit(draw.getrandbits(31)))).alias(f"m{i}") for i in range(BANDS * BAND)]
    keys = F.array(*[F.xxhash64(F.lit(b), *[f"m{i}" for i in range(b * BAND, (b + 1) * BAND)]) for b in range(BANDS)])
    members = scratch.keep(texts.select("doc", F.explode("pairs").alias("pair")).groupBy("doc").agg(*least)
                           .select("doc", F.explode(keys).alias("bucket")), "buckets")
    shared = members.groupBy("bucket").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first <> last")
    links = members.join(shared, "bucket").where("doc <> first").select("doc", "first").distinct()
    both = links.join(texts, "doc").join(texts.select(F.col("doc").alias("first"), F.col("pairs").alias("others")), "first")
    common = F.size(F.array_intersect("pairs", "others"))
    close = both.where(common * (1 + ALIKE) >= (F.size("pairs") + F.size("others")) * ALIKE)
    groups = smallest_reachable(close.select(F.col("doc").alias("u"), F.col("first").alias("v")), scratch)
    scratch.drop("pairs")
    scratch.drop("buckets")
    return groups


def recurring_lines(df: DataFrame, text: str, least_documents: int = 5, depth: int = 5, least_fixed: float = 0.5,
                    least_words: int = 3, long_line: int = 50, least_for_long: int = 2) -> DataFrame:
    """Lines to drop: ``doc`` (a hash of the text) and ``lines``, their places in the text from 0.

    A template counts if at least ``least_fixed`` of its words, and one at least,
    are fixed, and it occurs in at least ``least_documents`` documents.  Short lines
    recur by chance, the more so in a large corpus: a line of n words must also be
    in more than one of 10^n documents, and lines of fewer than ``least_words``
    words, such as a closing bracket, always stay, like blank lines.  Words with
    digits are never fixed, since rows of numbers are data.  Lines of ``long_line``
    words or more do not recur by chance, so ``least_for_long`` documents are enough.
    Copies and near-copies of a document repeat its lines, which does not make
    them boilerplate: each group of them counts as one document.
    """
    scratch, n = Scratch(df.sparkSession, "lines"), F.col("leaf").bitwiseAND(F.lit(MOST))
    by_chance = F.lit(float(df.count())) * F.pow(F.lit(10.0), -n)
    enough = F.when(n >= long_line, F.col("count") >= least_for_long).otherwise((F.col("count") >= least_documents) & (F.col("count") > by_chance))
    rows = df.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("doc"), F.col(text).alias("text"))
    # Each document counts once for a leaf, so counts combine before the shuffle.
    leaves = F.array_distinct(_parsed(F.col("text"), depth, least_words)["leaf"])
    frequent = scratch.keep(rows.select("doc", F.explode(leaves).alias("leaf")).where("leaf is not null")
                            .groupBy("leaf").agg(F.count("*").alias("count"), F.min("doc").alias("first"), F.max("doc").alias("last"))
                            .where(enough & (F.col("first") != F.col("last"))).select("leaf"), "leaves")
    lines = (rows.select("doc", F.posexplode(_parsed(F.col("text"), depth, least_words)).alias("line", "parsed")).where("parsed IS NOT NULL")
             .select("doc", "line", "parsed.words", "parsed.leaf"))
    # From here on, equal texts are one.  The smaller side of a join with texts is hashed, which spares sorting them.
    known = scratch.keep(lines.join(frequent.hint("shuffle_hash"), "leaf").distinct().withColumn("words", F.split("words", " ")), "known")

    # Past the leading words, a word is fixed if enough lines of the leaf have it at the same place.
    rest = known.where(F.size("words") > depth).select("doc", "line", "leaf", F.posexplode("words").alias("place", "word")).where((F.col("place") >= depth) & (F.col("word") != FIELD))
    fixed = rest.groupBy("leaf", "place", "word").count().where(enough).drop("count")
    tails = (rest.join(fixed, ["leaf", "place", "word"]).groupBy("doc", "line")
             .agg(F.count("*").alias("fixed"), F.sum(F.xxhash64("place", "word").cast("decimal(38,0)")).alias("tail")))
    leading = F.size(F.filter(F.slice("words", 1, depth), lambda word: word != FIELD))
    parsed = (known.select("doc", "line", "leaf", F.size("words").alias("n"), leading.alias("leading")).join(tails, ["doc", "line"], "left")
              .withColumn("fixed", F.coalesce("fixed", F.lit(0)) + F.col("leading"))
              .withColumn("template", F.when(F.col("fixed") >= F.greatest(F.lit(1), F.col("n") * least_fixed), F.xxhash64("leaf", "tail"))))
    parsed = scratch.keep(parsed.where("template is not null").select("doc", "line", "leaf", "template"), "parsed")
    scratch.drop("known")

    def in_enough(lines: DataFrame, document: str) -> DataFrame:
        counts = lines.select(document, "leaf", "template").distinct().groupBy("leaf", "template").count()
        return lines.join(counts.where(enough).drop("count"), ["leaf", "template"])

    repeated = scratch.keep(in_enough(parsed, "doc"), "repeated")
    copies = near_copies(rows.join(repeated.select("doc").distinct().hint("shuffle_hash"), "doc", "left_semi").distinct(), scratch)
    grouped = repeated.join(copies, F.col("doc") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc"))
    return in_enough(scratch.keep(grouped.select("doc", "line", "leaf", "template", "group"), "grouped"), "group").groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(df: DataFrame, key: str, text: str, report: str | None = None, **options: float) -> DataFrame:
    """The same rows and columns, with recurring lines taken out of the text.

    Rows with a null text stay as they are, and rows with a null key and repeated
    rows are treated like others; an empty table stays empty.  Options are those of
    :func:`recurring_lines`; ``report`` names a column for the number of dropped lines.
    """
    drops = recurring_lines(df, text, **options)
    # Null texts have nothing to drop; their keys spread them.
    own = F.when(F.col(text).isNull(), F.xxhash64(key)).otherwise(F.xxhash64(text))
    # The row travels as one struct, so its columns may have any names.
    marked = df.select(own.alias("own"), F.struct(*df.columns).alias("row")).join(
        drops.hint("shuffle_hash"), (F.col("own") == F.col("doc")) & F.col("row")[text].isNotNull(), "left")
    kept = F.array_join(F.filter(F.split(F.col("row")[text], "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    cleaned = F.when(F.col("lines").isNull(), F.col("row")[text]).otherwise(kept)
    dropped = [F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias(report)] if report else []
    return marked.select(*[(cleaned if c == text else F.col("row")[c]).alias(c) for c in df.columns], *dropped)
