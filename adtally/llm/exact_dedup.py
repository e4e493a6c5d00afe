"""Exact duplicates by sorting content.

Texts are equal when they are the same after every run of white space became one
blank. Sampled splitters deal the normalised texts into ranges, each range is sorted
(spilling to disk as needed) so that equal texts lie side by side, and neighbours are
compared in full. Spark's range partitioning takes the splitters from a sample of the
sort key's head, the first characters and a hash, so no whole text is sent to the driver.

A text with thousands of copies would fill one range. Such texts are found in a sample
first; there are at most ``1 / HOT_SHARE`` of them. They skip the sort: each task
reduces its copies to one row, and the few totals are sent back to the copies.
Both ways are exact, whatever the sample holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.common import fresh_name, numbered, renamed_back, single_blanks, with_results

HEAD_CHARS = 32
SAMPLE_ROWS = 50_000
HOT_SHARE = 0.001


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Added columns (an input column of the same name gives way):

    * ``keep_id``: smallest id of the group,
    * ``group_size``: rows in the group,
    * ``kept``: true for exactly one row of each group, one whose id is ``keep_id``,
    * ``text_sha256``: lowercase hex digest of the normalised text in UTF-8.

    A null text counts as empty, and empty texts are equal to each other. Null ids
    come last: ``keep_id`` is null only when every id of the group is. Rows repeated
    in full are copies like any other, so one of them stays. An empty table gives an
    empty result.
    """
    row_id, norm, key, head, digest, total_of, low, size = (
        fresh_name(docs, n) for n in ("row_id", "norm", "text_key", "text_head", "digest", "total_of", "low", "size")
    )
    normalised = single_blanks(text_col)
    keyed = docs.withColumns({row_id: F.col(id_col), key: F.xxhash64(normalised)})
    hot_keys = _hot_keys(keyed.select(key), key, sample_rows, hot_share)
    hot = F.col(key).isin(hot_keys)

    ranged = (
        keyed.where(~hot)
        .withColumn(head, F.substring(normalised, 1, HEAD_CHARS))
        .repartitionByRange(head, key)
        .withColumn(norm, normalised)
    )
    neighbours = Window.partitionBy(head, key, norm).orderBy(F.col(row_id).asc_nulls_last())
    equals = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_copies = with_results(
        ranged,
        {
            "keep_id": F.min(row_id).over(equals),
            "group_size": F.count(F.lit(1)).over(equals),
            "kept": F.row_number().over(neighbours) == 1,
            "text_sha256": F.sha2(F.col(norm).cast("binary"), 256),
        },
    ).drop(row_id, key, head, norm)
    if not hot_keys:
        return sorted_copies

    copies = keyed.where(hot).withColumn(digest, F.sha2(normalised.cast("binary"), 256))
    totals = copies.groupBy(F.col(digest).alias(total_of)).agg(F.min(row_id).alias(low), F.count(F.lit(1)).alias(size))
    same_id = Window.partitionBy(digest, row_id).orderBy(row_id)
    hot_copies = with_results(
        copies.join(F.broadcast(totals), F.col(digest).eqNullSafe(F.col(total_of))),
        {
            "keep_id": F.col(low),
            "group_size": F.col(size),
            "kept": F.col(row_id).eqNullSafe(F.col(low)) & (F.row_number().over(same_id) == 1),
            "text_sha256": F.col(digest),
        },
    )
    return sorted_copies.unionByName(hot_copies.drop(row_id, key, digest, total_of, low, size))


def _hot_keys(keys: DataFrame, key: str, sample_rows: int, share: float) -> list[int]:
    """Keys that hold about ``share`` of a sample or more: ``1 / share`` keys at most."""
    rows = keys.count()
    part = keys.sample(min(1.0, sample_rows / rows), seed=1) if rows > sample_rows else keys
    least = max(16, int(min(rows, sample_rows) * share))
    return [row[0] for row in part.groupBy(key).count().where(F.col("count") >= least).select(key).collect()]


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with their columns."""
    plain, names = numbered(docs)
    kept = exact_duplicates(plain, names[id_col], names[text_col]).where("kept")
    return renamed_back(kept, names)
