"""Bounded training samples of labelled documents, and the folds kept out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Fold of a document, from 0, by its id alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    held_out: Column,
    rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[tuple[str, int]]:
    """About ``rows`` labelled texts outside ``held_out``, each distinct text once, on the driver.

    Ids are picked by hash, so the same documents come back each time. Rows without a label
    or a text are left out.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out)
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    there = known.count()
    if there > rows:
        share = int(rows / there * 1_000_000)
        known = known.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1_000_000)) < share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = known.join(texts, "id").select("id", "text", "label").distinct().collect()
    return list({row["text"]: row["label"] for row in sorted(found, key=lambda row: row["id"])}.items())
