"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet and read
again, so a failed stage starts over from files and not from the first stage. All stages but
the last return the columns of ``documents``, whatever their names. Null and empty texts pass
through toxicity and quality as their models' bias says, are nobody's copy, hold no secret, and
are packed as an end of document. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm import near_duplicates, packing, resampling, secret_scan, toxicity
from varda.llm.word_ids import tokenizer_file
from varda.session import materialize, run_directory
from varda.sources.tables import read_table


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], passes: str, added: tuple[str, ...]) -> DataFrame:
    """Rows that pass; columns that share a name with those ``added`` by the judge are set aside for it."""
    own = {name: f"_own_{name}" for name in docs.columns if name in added}
    kept = judge(docs.withColumnsRenamed(own)).where(passes)
    return kept.select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier learned from ``labels`` scores below 0.7."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _judged(docs, lambda rows: toxicity.score(rows, model), f"score < {toxicity.THRESHOLD}", ("score",))


def sample_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the importance sample of documents that read like those labelled good."""
    good = read_table(spark, sf_dir, "labels").where("quality = 1")
    log_ratios, threshold = resampling.fit_sampler(docs, good)
    return _judged(
        docs, lambda rows: resampling.resample(rows, log_ratios, threshold), "kept", ("log_weight", "kept")
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its five-word shingles.

    Of several rows with one id, one stays.
    """
    found = materialize(near_duplicates.near_duplicate_components(docs).select("doc_id", "component_id"))
    kept = docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with their secrets replaced by marks."""
    return secret_scan.redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048: one row for each piece of a document."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", sample_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = run_directory(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
