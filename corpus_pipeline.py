"""From raw documents to a training mixture, one stored table after another.

Toxic documents go first, then repeated lines, near-duplicate documents and
documents that give away a benchmark; what is left is mixed so that its sources
meet their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.decontamination import find_contamination
from larder.llm.line_dedup import dedup_lines
from larder.llm.mixing import mix_sources
from larder.llm.queries import TARGET_WEIGHTS, contaminated, source_levels, table
from larder.llm.scratch import Scratch
from larder.llm.simhash import keep_one_each
from larder.llm.toxicity import fit_model, score_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    scored = score_toxicity(docs, fit_model(docs, table(spark, sf_dir, "labels")))
    return scored.where("toxic_predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that equal or resemble an earlier line."""
    found = dedup_lines(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark passages."""
    found = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~contaminated(F.col("n_hit"), F.col("n_words"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: chosen documents and how often each is used."""
    return mix_sources(docs, source_levels(), TARGET_WEIGHTS)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each works on its predecessor's stored result."""
    scratch = Scratch(spark)
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return docs
