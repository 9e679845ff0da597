"""Labelled documents, and logistic models learned from all of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolens.llm.common import near

#: Labels that are sent to every task at most; more are joined by shuffle.
SENT = 500_000


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Every row of ``docs`` that has a label (0 or 1) and isn't held out, with ``label``."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    ids = usable.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    return docs.join(near(ids, SENT), F.col("doc_id") == F.col("_id")).drop("_id")


def spreads(rows: DataFrame, width: int) -> np.ndarray:
    """Standard deviation of each of the ``width`` entries of ``x``, and a little more, so that none is zero."""
    return np.array(rows.agg(*(F.coalesce(F.stddev_pop(F.col("x")[i]), F.lit(0.0)) for i in range(width))).first(), float) + 1e-3


def fit_logistic(rows: DataFrame, ridge: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on all ``rows``: ``x`` (array), ``y`` (0 or 1) and ``weight``, which sums to 1.

    Newton's method; the ``ridge``, one penalty per weight, keeps them finite where
    the classes don't overlap.  In each round every task adds up its rows, and only
    these sums reach the driver.
    """
    width, w = len(ridge), np.zeros(len(ridge))
    for _ in range(40):
        def sums(batches: Iterator[pd.DataFrame], w: np.ndarray = w) -> Iterator[pd.DataFrame]:
            slope, curve = np.zeros(width), np.zeros((width, width))
            for batch in batches:
                if len(batch):
                    x, weight = np.stack(batch["x"].to_numpy()), batch["weight"].to_numpy()
                    p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
                    slope += x.T @ (weight * (batch["y"].to_numpy() - p))
                    curve += (x.T * (weight * p * (1 - p))) @ x
            yield pd.DataFrame({"slope": [slope], "curve": [curve.ravel()]})

        parts = rows.select("x", "y", "weight").mapInPandas(sums, "slope array<double>, curve array<double>").collect()
        slope = np.sum([r["slope"] for r in parts], 0) - ridge * w
        curve = np.sum([r["curve"] for r in parts], 0).reshape(width, width) + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w
