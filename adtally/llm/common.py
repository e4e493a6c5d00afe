"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.session import scratch_dir

# White space between words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"\x20\x09-\x0D"


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def single_blanks(text_col: str) -> Column:
    """The text with each run of white space as one blank; a null text is empty."""
    # Matches only what is not already a single blank.
    return F.regexp_replace(text_or_empty(text_col), rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+", " ")


def word_count(text_col: str) -> Column:
    """Number of words: blanks between them plus one."""
    line = F.trim(single_blanks(text_col))
    blanks = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(line == "", 0).otherwise(blanks + 1).cast("long")


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """``df`` with ``results`` added; an input column of the same name gives way."""
    names = {name.lower() for name in results}
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    return df.select(*rest, *(column.alias(name) for name, column in results.items()))


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns named by position, which clash with nothing, and the new name of each old one."""
    names = {c: f"column_{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def renamed_back(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns that :func:`numbered` renamed, under their old names; others are dropped."""
    return df.select(*(F.col(new).alias(old) for old, new in names.items()))


def staged(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: what was computed is on shared storage, so a lost executor
    costs no recomputation and later readers all see the same rows.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
