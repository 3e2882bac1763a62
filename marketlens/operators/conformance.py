"""Frame-level type conformance: apply the column rules to text frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.conform import coerce_integer, conform, null_tokens, parse_timestamp
from marketlens.model import Table


def coerce_integer_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Listed text columns to nullable ints (absent ones skipped); others pass through."""
    wanted = set(columns)
    return df.select(*[(coerce_integer(null_tokens(F.col(c)), c).alias(c) if c in wanted
                        else F.col(c)) for c in df.columns])


def parse_timestamp_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Listed text columns to ``timestamp_ntz``; unparseable non-empty text fails the job."""
    wanted = set(columns)
    return df.select(*[(parse_timestamp(null_tokens(F.col(c)), c).alias(c) if c in wanted
                        else F.col(c)) for c in df.columns])


def conform_types(df: DataFrame, table: Table) -> DataFrame:
    """A text frame of ``table``'s columns cast to the declared types (overflow fails)."""
    types = dict(table.columns)
    return df.select(*[conform(null_tokens(F.col(c)), c, types[c]).alias(c)
                       for c in df.columns if c in types])
