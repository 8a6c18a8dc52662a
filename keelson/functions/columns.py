"""Column helpers shared by the operators: name normalisation, schema binding, counting."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)


def snake_case(name: str) -> str:
    """'NumOfProducts' -> 'num_of_products', ' WITHDRAWAL AMT ' -> 'withdrawal_amt'."""
    text = name.strip()
    text = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", text)
    text = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", text)
    text = re.sub(r"[^0-9a-zA-Z]+", "_", text)
    return text.strip("_").lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every top-level column to snake case."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's fields by (snake-cased) name and cast them to its types.

    Binding by name keeps a file whose columns are reordered or extended readable. A field
    missing from the input is an error, not a silent NULL column.
    """
    named = normalize_column_names(df)
    missing = [f.name for f in schema.fields if f.name not in named.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return named.select(
        *[
            (F.col(f.name) if named.schema[f.name].dataType == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def count_where(condition: Column, name: str) -> Column:
    """Rows where ``condition`` is true; a NULL condition does not count. 0 on no rows."""
    return F.coalesce(F.count_if(condition), F.lit(0)).cast("bigint").alias(name)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, floating and decimal columns in table order; booleans are not numeric."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    """String columns in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _TEXT_TYPES)]


def id_columns(df: DataFrame) -> list[str]:
    """Columns whose lower-cased name contains '_id'."""
    return [c for c in df.columns if "_id" in c.lower()]
