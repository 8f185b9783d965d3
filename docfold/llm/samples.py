"""Bounded samples of labelled texts to train small models on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of one text that enter a training sample; scoring has no such limit.
MAX_CHARS = 40_000


def held_out(id_column: str, folds: int, fold: int):
    """Whether a row's id falls into the fold kept for testing; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def chosen_rows(labelled: DataFrame, label: str, rows: int, id_column: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of each label (all, if fewer), chosen by a hash of the
    id and so the same on every run. Rows without a label or id are left out."""
    labelled = labelled.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
    share = F.lit(0.0)
    for value, count in labelled.groupBy(label).count().collect():
        share = F.when(F.col(label) == value, min(1.0, rows / count)).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share * (1 << 20))


def sample_texts(chosen: DataFrame, label: str, most_chars: int = MAX_CHARS) -> pa.Table:
    """The chosen rows as columns text and label: the only text that reaches the driver.

    A longer text gives a stretch of ``most_chars`` from a place that its hash names."""
    first = 1 + F.pmod(F.xxhash64("text"), F.length("text") - most_chars + 1)
    stretch = F.when(F.length("text") > most_chars, F.substring("text", first.cast("int"), F.lit(most_chars))).otherwise(F.col("text"))
    return (chosen.where(F.col("text").isNotNull()).select(stretch.alias("text"), F.col(label).alias("label"))
            .orderBy(F.xxhash64("text"), "label").toArrow())
