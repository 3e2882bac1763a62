"""Helpers the text operators share: durable intermediate tables and joins that tolerate hot keys."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import run_dir


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps read the files instead of recomputing ``df``, so a lost
    executor costs one task's work and values such as generated row ids stay
    what they were.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, per_key: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row per ``key`` so that a hot key can be split over tasks.

    Adaptive execution only splits a hot partition when both inputs of the
    join arrive through exchanges of their own.  An aggregate is already
    dealt out by its key and would skip that exchange; a second join column,
    which follows from the key, makes it take one.
    """
    keys = [key] if isinstance(key, str) else key
    also = F.pmod(F.hash(*keys), F.lit(1 << 20))
    left = rows.withColumn("_also", also)
    right = per_key.withColumn("_also", also)
    return left.join(right, [*keys, "_also"], how).drop("_also")


def text_runs(texts: list[bytes | None], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive ``texts`` in runs of about ``size`` bytes, each with its first position; null as empty."""
    start, run, held = 0, [], 0
    for at, text in enumerate(texts):
        run.append(text or b"")
        held += len(run[-1])
        if held >= size:
            yield start, run
            start, run, held = at + 1, [], 0
    if run:
        yield start, run
