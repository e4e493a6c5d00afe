"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and works on all rows that the stage before it
kept; ``folder`` holds the tables beside the documents, such as ``labels``. All stages but the
last return the columns of the documents. Null and empty texts pass through until the mix,
which takes words; repeated rows, null values and extra columns are allowed in every stage,
and empty tables stay empty.

    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.llm.common import read_corpus, staged
from adtally.llm.exact_dedup import drop_exact_duplicates
from adtally.llm.mixing import mixed_documents
from adtally.llm.ngram_join import drop_near_duplicates
from adtally.llm.packing import pack_documents
from adtally.llm.queries import toxicity_model
from adtally.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, toxicity_model(spark, folder))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80% equal five-word shingles."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's share of the training words asks for."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokenised documents in pieces, packed into sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of ``folder``; what each returns is written before the next."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
