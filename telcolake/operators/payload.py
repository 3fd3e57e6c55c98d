"""Rows without repeats and redeliveries, shuffled as a digest and the columns a job needs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

LANDING = ("source_file", "landed_at")


def _values(schema: StructType, above: str = "") -> Iterator[str]:
    """SQL of every column and nested field; arrays as text, which shows their NULL elements."""
    for field in schema.fields:
        name = f"{above}`{field.name}`"
        yield f"to_json({name})" if isinstance(field.dataType, ArrayType) else name
        if isinstance(field.dataType, StructType):
            yield from _values(field.dataType, f"{name}.")


def payload_digest(df: DataFrame) -> list[Column]:
    """128 bits that name a row's values, landing path and time left out.

    Hashing skips NULLs, so their places are hashed as well.  The expression is
    built as one text, since a call for each field takes longer than the plan.
    """
    values = list(_values(StructType([f for f in df.schema.fields if f.name not in LANDING])))
    hashed = f"array({', '.join(f'{v} IS NULL' for v in values)}), {', '.join(values)}"
    return [F.expr(f"xxhash64({hashed})").alias("_low"), F.expr(f"xxhash64(1, {hashed})").alias("_high")]


def distinct_payload(df: DataFrame, *measures: Column | str) -> DataFrame:
    """``measures`` of each row; rows equal in everything but landing path and time count once."""
    return df.select(*measures, *payload_digest(df)).distinct().drop("_low", "_high")
