"""The jobs over a folder of corpus tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.byte_bpe import encode_and_decode
from ludolake.llm.contamination import find_passages
from ludolake.llm.licenses import scan_licenses
from ludolake.llm.line_templates import drop_recurring_lines
from ludolake.llm.nearest import nearest_neighbours
from ludolake.llm.packing import pack_documents
from ludolake.llm.phrases import mine_phrases
from ludolake.llm.sharding import shard_records
from ludolake.llm.simhash import group_near_duplicates
from ludolake.llm.tables import read_table, read_tokenizer
from ludolake.llm.token_counts import count_tokens
from ludolake.llm.toxicity import score_toxicity, train_toxicity
from ludolake.llm.vector_duplicates import link_similar_vectors
from ludolake.llm.whitening import whiten


def held_out(key: str) -> Column:
    """A fifth of the keys, chosen by their checksum, whose labels are kept from learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence wording per document: places of licence names, labels of names and texts, and how sure the find is."""
    found = scan_licenses(read_table(spark, folder, "documents"), "doc_id", "text")
    starts = F.transform("phrases", lambda p: p["start"])
    named = F.transform("phrases", lambda p: p["label"])
    labels = F.concat(named, F.transform("spans", lambda s: s["label"]))
    text_cover = F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        # A licence named in passing is half a proof; the covered share of a licence text makes up the rest.
        (1 - (1 - text_cover) * F.when(F.size("phrases") > 0, 0.5).otherwise(1.0)).alias("score"), "spans")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents, and how many lines that took."""
    return drop_recurring_lines(read_table(spark, folder, "documents"), "doc_id", "text", report="n_dropped").select("doc_id", "text", "n_dropped")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document under the byte-level BPE tokenizer, and whether they exceed a context of 512."""
    return count_tokens(read_table(spark, folder, "documents"), "doc_id", "text", read_tokenizer("byte_bpe_50k.json"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text", shingle=3, radius=3)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training windows of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), "doc_id", "text", read_tokenizer("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under the multilingual byte-level BPE ranks: digests of the ids and of the text they decode to."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), "doc_id", "text",
                              read_tokenizer("byte_bpe_multi_50k.tiktoken"), digests=True)
    return coded.select("doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight, and among nine."""
    placed = shard_records(read_table(spark, folder, "documents"), "doc_id", "text")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, chosen by id, is held out from learning."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity(documents, read_table(spark, folder, "labels"), "doc_id", "text", "toxic", ~held_out("doc_id"))
    scored = score_toxicity(documents, "doc_id", "text", model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("record") % 100 == 0)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links at a cosine of 0.95 or more, groups, and the one vector that stays of each."""
    linked = link_similar_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", cosine=0.95)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark, and in which of its items."""
    found = find_passages(read_table(spark, folder, "documents"), "doc_id", "text", read_table(spark, folder, "benchmark"), "item_id", "text")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen main components of every vector, each with unit variance over the distinct vectors."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding").withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def characteristic_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most beyond chance."""
    return mine_phrases(read_table(spark, folder, "documents"), "text", "lang", least=100, longest=5, top=2000)
