"""Spellings of one studio's name, from the studio list and the games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.text import clean_company_name, cut_at_marker, parse_list_literal
from ludolake.operators.groups import linked_groups
from ludolake.operators.similarity import character_triples, similar_sets
from ludolake.plans.zone import Lake


def find_studio_aliases(spark: SparkSession, lake_dir: str, share: float = 0.8) -> DataFrame:
    """Per written name: the studio it stands for (the shortest spelling of its group) and the number of spellings.

    Names are alike if their cores (without legal forms, footnotes, countries and
    case) have ``share`` of their character triples in common.  The pairs of alike
    names are written beside, as the table ``reports/alike_studio_names``.
    """
    lake = Lake.of(spark, lake_dir)
    listed = lake.raw("studios_raw").select(F.col("developer_name").alias("name"))
    named = lake.raw("store_details_raw").select(F.explode(parse_list_literal("developers")).alias("name"))
    core = F.lower(F.regexp_replace(clean_company_name(cut_at_marker("name")), r"(?U)\s+", " "))
    names = lake.scratch(listed.unionByName(named).distinct().withColumn("core", core).where(F.length("core") > 0), "studio_names")
    shortest = F.min(F.struct(F.length("name").alias("length"), "name")).alias("shortest")
    cores = lake.scratch(names.groupBy("core").agg(shortest), "studio_cores")

    alike = lake.scratch(similar_sets(cores.withColumn("triples", character_triples(F.col("core"))), "core", "triples", share, lake.scratch), "alike_cores")
    one, other = (cores.select(F.col("core").alias(side), F.col("shortest.name").alias(column)) for side, column in (("left", "name"), ("right", "other_name")))
    same_core = names.join(cores, "core").where("name <> shortest.name").select("name", F.col("shortest.name").alias("other_name"), F.lit(1.0).alias("share"))
    lake.table("reports/alike_studio_names", lambda: alike.join(one, "left").join(other, "right").select("name", "other_name", "share").unionByName(same_core))

    groups = linked_groups(alike, lake.scratch)
    grouped = names.join(groups, F.col("core") == F.col("member"), "left").select("name", F.coalesce("first", "core").alias("group"))
    studios = grouped.groupBy("group").agg(shortest, F.count("*").alias("spellings"))
    return grouped.join(studios, "group").select("name", F.col("shortest.name").alias("studio"), "spellings")
