"""Mixing sources to target weights.

Every row gets a random key, a hash of its id, which puts each source in a fixed random
order. The key's range is cut into equal slices; slice totals give the words before each
slice, a running sum inside each slice gives the words before each row, and the mix takes
rows in that order until the source's budget is spent, to the word. A budget above the
source's size takes the whole source again first (further epochs). Slices hold about the
same number of rows, so a source with a third of all rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.common import SPACE, fresh_name, numbered, renamed_back, with_results, word_count

SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_epochs: float) -> DataFrame:
    """``target`` for each row of ``sizes`` (``source``, ``source_size``): one row per source.

    Sources in code point order, null last, take ``weights`` in turn. Together they get
    ``share`` times all words, in proportion to weight, but none more than ``most_epochs``
    times its size; what that leaves over is shared by weight among the others.

    Sorted by size per weight, the capped sources come first. So whether a source is capped
    follows from the sums over those before it, and the first one that is not capped fixes
    the words per unit of weight of all others.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighted.withColumn("level", left / weight_left).withColumn(
        "open_level", F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))
    )
    # From the first open source on, levels only fall: the first is the largest.
    first_open = F.max("open_level").over(everything)
    return level.select(
        "source", "source_size", F.least("cap", F.coalesce(first_open * F.col("weight"), F.col("cap"))).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: float = 2,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with the number of its words that the mix takes.

    Added columns (an input column of the same name gives way): ``size`` (words of the
    text), ``source_size``, ``target`` (words, of its source) and ``taken`` (words,
    repeats counted). The words taken of a source add up to its target, rounded down.
    ``taken`` is at most ``most_epochs`` times ``size``: whole epochs, plus the whole text,
    nothing, or for one text of each source its first words.

    A null text has no words; a null source is a source of its own, the last one. Rows that
    repeat an id are ordered by their text, and rows repeated in full are taken in turn.
    Null ids are allowed. The same rows, seed and weights give the same mix. An empty table
    gives an empty result.
    """
    size, key, tie, part, before, source, slice_source, slice_part = (
        fresh_name(docs, n)
        for n in ("size_", "random_key", "text_key", "key_slice", "words_before", "source_", "slice_source", "slice_part")
    )
    random_key = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    sized = docs.withColumns(
        {
            size: word_count(text_col),
            source: F.col(source_col),
            key: random_key,
            tie: F.xxhash64(text_col),
            part: F.shiftright(random_key, 64 - SLICE_BITS),
        }
    )
    slices = sized.groupBy(F.col(source).alias(slice_source), F.col(part).alias(slice_part)).agg(F.sum(size).alias("words"))
    sizes = slices.groupBy(F.col(slice_source).alias("source")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    earlier = Window.partitionBy(slice_source).orderBy(slice_part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn(before, F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets, F.col(slice_source).eqNullSafe(F.col("source")))
        .select(slice_source, slice_part, before, F.struct("source_size", "target").alias("plan"))
    )
    plan = fresh_name(docs, "plan_")
    starts = starts.withColumnRenamed("plan", plan)
    in_slice = Window.partitionBy(source, part).orderBy(key, id_col, tie)
    placed = sized.join(
        starts, F.col(source).eqNullSafe(F.col(slice_source)) & (F.col(part) == F.col(slice_part))
    ).withColumn(
        before,
        F.col(before) + F.sum(size).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size),
    )
    source_size, target = F.col(f"{plan}.source_size"), F.col(f"{plan}.target")
    budget = F.floor(target)
    epochs = F.when(source_size > 0, F.floor(budget / F.greatest(source_size, F.lit(1)))).otherwise(0)
    rest = budget - epochs * source_size - F.col(before)
    taken = epochs * F.col(size) + F.greatest(F.lit(0), F.least(F.col(size), rest))
    return with_results(
        placed,
        {"size": F.col(size), "source_size": source_size, "target": target, "taken": taken.cast("long")},
    ).drop(size, source, key, tie, part, slice_source, slice_part, before, plan)


def mixed_documents(docs: DataFrame, text_col: str = "text", chars_col: str = "n_chars", **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with its columns.

    The one text of a source that the budget cuts keeps its first words, one blank between
    them, and ``chars_col`` (if there is one) is set to its new length. Rows without words
    are not in the mix.
    """
    plain, names = numbered(docs)
    columns = {f"{k}_col": names[settings.pop(f"{k}_col", v)] for k, v in (("id", "doc_id"), ("source", "source"))}
    text = names[text_col]
    mix = mix_sources(plain, text_col=text, **columns, **settings).where("taken > 0")
    mix = mix.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    cut = words < F.col("size")
    first_words = F.array_join(
        F.slice(F.split(F.regexp_replace(text, rf"^[{SPACE}]+", ""), rf"[{SPACE}]+"), F.lit(1), words.cast("int")), " "
    )
    mix = mix.withColumn("cut", cut).withColumn(text, F.when(F.col("cut"), first_words).otherwise(F.col(text)))
    if chars_col in names:
        chars = F.col(names[chars_col])
        length = F.length(text).cast(docs.schema[chars_col].dataType)
        mix = mix.withColumn(names[chars_col], F.when(F.col("cut"), length).otherwise(chars))
    return renamed_back(mix, names)
