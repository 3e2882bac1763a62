"""Release the order dataset for training, but only from tables that pass every validation check."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.dataset import ml_order_dataset
from marketlens.plans.layout import read_dataset_snapshot, write_dataset_snapshot
from marketlens.plans.validation import validate
from marketlens.session import read_if_stored


def release_dataset(frames: dict[str, DataFrame], folder: str) -> str:
    """Validate the nine tables and publish their dataset in ``folder``; returns where it was written.

    The first failed check of the validation report raises ``CheckFailed``, and
    the earlier release stays as it was.  Readers see the new release only once
    all of it is written.
    """
    validate(frames)
    # Separate aggregates per order shuffle less than one that expands every item row.
    dataset = ml_order_dataset(*[frames[t] for t in ("shop_orders", "customers", "order_items", "order_payments")],
                               co_partitioned=True)
    return write_dataset_snapshot(dataset, folder)


def released_dataset(spark: SparkSession, folder: str) -> DataFrame | None:
    """The released dataset, or None if nothing was ever released."""
    if read_if_stored(spark, os.path.join(folder, "_CURRENT")) is None:
        return None
    return read_dataset_snapshot(spark, folder)
