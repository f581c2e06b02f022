"""From raw documents to packed training windows, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.jobs import held_out
from ludolake.llm.line_templates import drop_recurring_lines
from ludolake.llm.packing import pack_documents
from ludolake.llm.simhash import keep_one_of_each
from ludolake.llm.tables import Scratch, read_table, read_tokenizer
from ludolake.llm.toxicity import drop_toxic, train_toxicity


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from the folder's labels does not call toxic."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"), "doc_id", "text", "toxic", ~held_out("doc_id"))
    return drop_toxic(docs, "text", model)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    kept = drop_recurring_lines(docs, "doc_id", "text")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs, "doc_id", "text", shingle=3, radius=3)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in training windows of 4096 tokens."""
    return pack_documents(docs, "doc_id", "text", read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the one before it wrote."""
    scratch, docs = Scratch(spark, "pipeline"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, folder), f"stage-{number}")
    return docs
