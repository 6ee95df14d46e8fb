"""Bounded samples of labelled texts for the classifiers to learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts over this size are not learned from (they are scored like all others), which
# bounds what a sample of some thousand texts holds in memory.
LONGEST_BYTES = 20_000


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id",
           text: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``most`` rows of ``labels``, chosen by a
    hash of their key. Rows without a key, a label or a text are left out."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(most))
    rows = (docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
            .where(F.octet_length("text") <= LONGEST_BYTES)
            .join(F.broadcast(chosen), "key").select("key", "text", "label").toArrow())
    rows = rows.sort_by("key").combine_chunks()
    texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.binary())
    return texts, rows["label"].to_numpy().astype(float)
