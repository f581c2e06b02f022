"""Reading landed CSV and JSON files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.operators.cleaning import MISSING_TOKENS, normalize_nulls


def read_raw_csv(spark: SparkSession, path: str, schema: str | StructType,
                 na_tokens=MISSING_TOKENS) -> DataFrame:
    """A headed CSV whose quoted fields may span lines; the missing-value tokens become NULL.

    The CSV reader keeps ``NA`` as text, so the tokens are applied afterwards
    in one projection.
    """
    df = (spark.read.schema(schema).option("header", True).option("multiLine", True)
          .option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    return normalize_nulls(df, tokens=na_tokens)


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = "\t",
                   encoding: str = "UTF-8", header: bool = True) -> DataFrame:
    """A delimited text file with a given separator and character set (for example ISO-8859-1)."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("encoding", encoding).option("multiLine", True).option("escape", '"').csv(path))


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct columns become top-level columns with dotted names; arrays and maps stay whole."""
    cols = []

    def walk(prefix: list[str], dtype) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType)
        else:
            ref = F.col(prefix[0])
            for part in prefix[1:]:
                ref = ref.getField(part)
            cols.append(ref.alias(sep.join(prefix)))

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    return df.select(*cols)


def read_json_records(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """JSON-lines records with a declared schema, flattened to dotted column names."""
    return flatten_records(spark.read.schema(schema).json(path))
