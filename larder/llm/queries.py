"""The corpus operators applied to whole tables, with digests of their results.

Each function reads the tables it needs from a folder of Parquet tables and
returns one row for each document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.byte_pairs import decode_tokens, encode_texts, read_tokenizer
from larder.llm.decontamination import find_contamination
from larder.llm.embedding_dedup import link_embeddings
from larder.llm.line_dedup import dedup_lines
from larder.llm.mixing import mix_sources
from larder.llm.personal_data import find_personal_data
from larder.llm.secret_scan import scan_secrets
from larder.llm.simhash import near_duplicates
from larder.llm.substring_dedup import dedup_passages
from larder.llm.suffix_dedup import remove_repeated_strings
from larder.llm.toxicity import fit_model, held_out, score_toxicity

SOURCES_PER_DOMAIN = 5
DOMAIN_WEIGHTS = {"0": 4.0, "1": 3.0, "2": 2.0, "3": 1.0}
LANGUAGE_WEIGHTS = {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0}
TARGET_WEIGHTS = {(d,): w for d, w in DOMAIN_WEIGHTS.items()} | {(d, x): w for d in DOMAIN_WEIGHTS for x, w in LANGUAGE_WEIGHTS.items()}
"""What the mixture aims at: 40, 30, 20 and 10 % for the four domains, and half of each in English.

The other three languages share the rest evenly, and so do the sources of a
language.  Domains and languages that aren't listed weigh 1.
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def joined_spans(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_digest(found: DataFrame, column: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the basic kinds, the hash of their spans, and all spans as text."""
    spans = F.col(column)

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = joined_spans(F.filter(spans, lambda s: s["kind"].isin(*kinds)))
    return found.select("doc_id", *map(count, kinds), F.sha2(base, 256).alias("base_sha256"), joined_spans(spans).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because their passage of 20 words occurred before."""
    return dedup_passages(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because a string of 200 bytes around them occurs twice."""
    return remove_repeated_strings(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near-duplicates and their group."""
    return link_embeddings(table(spark, folder, "embeddings"))


def source_levels() -> dict[str, Column]:
    """Domain, language and source; the numbered sources form domains of five, others are domains of their own."""
    number = F.regexp_extract("source", "([0-9]+)$", 1)
    domain = F.when(number != "", F.floor(number.cast("double") / SOURCES_PER_DOMAIN).cast("string")).otherwise(F.col("source"))
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that domains and their languages meet their target weights."""
    return mix_sources(table(spark, folder, "documents"), source_levels(), TARGET_WEIGHTS).select("doc_id", "lang", "source", "n_tokens", "copies")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return span_digest(scan_secrets(table(spark, folder, "documents")), "secrets", ("assign", "access", "hex"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return span_digest(find_personal_data(table(spark, folder, "documents")), "pii", ("email", "ip", "card", "phone"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that equal or resemble an earlier one."""
    return dedup_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_lines_removed")


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words stand in passages of the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from four fifths of the labels."""
    documents = table(spark, folder, "documents")
    scored = score_toxicity(documents, fit_model(documents, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxic_score").alias("score"), F.col("toxic_predicted").alias("predicted"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and hash of each document's tokens, and the hash of the text they decode to.

    ``vocabulary`` is a tokenizer file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = read_tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return decode_tokens(encoded, tokenizer).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
