"""What was known at a time: the newest record before each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def newest_before(rows: DataFrame, records: DataFrame, key: str, time: str, record_time: str, tie: str) -> DataFrame:
    """Every row with the columns of the newest record of its ``key`` that isn't later than ``time``, or nulls.

    Of records with the same time, the one with the greatest ``tie`` counts.
    Records become spans that end with the next record.  Spans are dealt to the
    days that rows of their key have, so a row only meets the spans of its day,
    and Spark can split the rows of a frequent key and day among tasks.
    """
    until = F.lead(record_time).over(Window.partitionBy(key).orderBy(record_time, tie))
    spans = records.withColumn("__until", until).where(F.col("__until").isNull() | (F.col("__until") > F.col(record_time)))
    dated = rows.withColumn("__day", F.to_date(time))
    days = dated.select(key, "__day").distinct()
    begins, ends = F.col("__day").cast("timestamp"), F.date_add("__day", 1).cast("timestamp")
    daily = spans.join(days, key).where((F.col(record_time) < ends) & (F.col("__until").isNull() | (F.col("__until") > begins)))
    left, right = dated.alias("l"), daily.alias("r")
    on = ((F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col("l.__day") == F.col("r.__day")) & (F.col(f"l.{time}") >= F.col(f"r.{record_time}"))
          & (F.col("r.__until").isNull() | (F.col(f"l.{time}") < F.col("r.__until"))))
    return left.join(right, on, "left").select("l.*", *[f"r.{c}" for c in records.columns if c != key]).drop("__day")
