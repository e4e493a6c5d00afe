"""Runnable corpus queries: one function of ``(spark, folder)`` for each operation.

Each applies its operation to the whole ``documents`` table of ``folder`` and returns one
row per document (per piece, for packing), in the columns a report or a later job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import compression_rules, quality_cnn, toxicity
from adtally.llm.common import read_corpus
from adtally.llm.credentials import BASE_KINDS, find_credentials
from adtally.llm.decontamination import mark_contamination
from adtally.llm.exact_dedup import exact_duplicates
from adtally.llm.fill_in_middle import fill_in_middle, restored_text
from adtally.llm.mixing import mix_sources
from adtally.llm.ngram_join import ngram_components
from adtally.llm.packing import pack_documents
from adtally.llm.repeats import cut_repeats
from adtally.llm.samples import fold, labelled_sample
from adtally.llm.token_alignment import align_tokens


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with an equal text."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words a mix of the sources takes."""
    docs = read_corpus(spark, folder).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed training sequences."""
    pieces = pack_documents(read_corpus(spark, folder))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, counts over its text and whether the compression rules keep it.

    The limits are fitted to all labelled texts but a third, which is held out.
    """
    docs = read_corpus(spark, folder).select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labels = read_corpus(spark, folder, "labels")
    limits = compression_rules.fit_corpus_limits(docs, labels, "quality", held_out)
    return compression_rules.compression_rules(docs, limits=limits).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
        "odd_chunks",
        "verdict",
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its leaked credentials, including weak ones that a partner confirms."""
    found = find_credentials(read_corpus(spark, folder))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the probability that its text is good; a third is held out of training."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    sample = labelled_sample(docs, read_corpus(spark, folder, "labels"), "quality", held_out, quality_cnn.SAMPLE_ROWS)
    scored = quality_cnn.score_quality(docs, quality_cnn.fit_quality(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the probability that its text is toxic; a fifth is held out of training."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labels, without the fold that is held out."""
    labels = read_corpus(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    sample = labelled_sample(read_corpus(spark, folder), labels, "toxic", held_out, toxicity.SAMPLE_ROWS)
    return toxicity.fit_toxicity(sample)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group it reaches by links of 85% equal four-word shingles."""
    return ngram_components(read_corpus(spark, folder), words=4, threshold=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it stands earlier in the corpus, and a digest of the rest."""
    found = cut_repeats(read_corpus(spark, folder).select("doc_id", "text"))
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, length: total + length).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how it is cut into a fill-in-the-middle example, with digests of the
    example and of the text restored from it."""
    examples = fill_in_middle(read_corpus(spark, folder).select("doc_id", "text"))
    return examples.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words lie in passages of benchmark items, and of which."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    found = mark_contamination(docs, read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how the tokens of two tokenizers correspond, with a digest of the groups."""
    found = align_tokens(read_corpus(spark, folder))
    groups = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256")
    )
