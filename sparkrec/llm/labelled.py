"""Bounded samples of labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """The rows of up to ``most`` labels, with a boolean column ``positive``.

    Labels are taken in the order of a hash of their key, so the sample is
    random and reruns agree. Null labels and keys are left out. At most
    ``most`` keys are sent to the tasks that read the rows.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("label_key"), (F.col(label) != 0).alias("positive"))
        .orderBy(F.xxhash64("label_key"), "label_key", "positive").limit(most)
    )
    return rows.drop("positive", "label_key").join(F.broadcast(chosen), F.col(key) == F.col("label_key")).drop("label_key")
