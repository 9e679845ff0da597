"""Turn raw documents into a training corpus.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the folder that all executors share and reads it back,
so a stage never recomputes the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.llm.common import carrying, read, stored
from petrolens.llm.decontaminate import drop_contaminated
from petrolens.llm.line_dedup import dedup_lines
from petrolens.llm.mixing import mix, words_in
from petrolens.llm.quality import score_quality
from petrolens.llm.similarity import drop_similar


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranking, learned from the labels in ``folder``, puts at its cut or above."""
    labels = read(spark, folder, "labels")
    return carrying(docs, ["doc_id", "text"], lambda rows: score_quality(rows, labels).where("quality_score >= 0.5"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is left go."""
    def cut(rows: DataFrame) -> DataFrame:
        left = dedup_lines(rows).where((F.col("removed_lines") == 0) | (words_in(F.col("text")) > 0))
        if "n_chars" in rows.columns:
            left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        return left

    return carrying(docs, [c for c in docs.columns if c in ("doc_id", "text", "n_chars")], cut)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_similar(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the benchmark in ``folder`` doesn't contaminate."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mix(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made of the ``documents`` in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
