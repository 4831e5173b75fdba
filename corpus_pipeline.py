"""From raw documents to token files: the stages that prepare a training corpus, in order."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrank.llm.decontamination import drop_contaminated
from stockrank.llm.language_id import drop_unidentified, learn
from stockrank.llm.minhash_forest import drop_near_duplicates
from stockrank.llm.mixing import mixed_documents
from stockrank.llm.storage import stored
from stockrank.llm.token_tables import read_tokens, write_tokens
from stockrank.llm.tokenization import tokenizer_file
from stockrank.sources.sinks import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language a model learned from the labelled ones can tell."""
    return drop_unidentified(docs, learn(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no passage with a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all token ids in order of document, and return which document stands in which file, as read from there."""
    path = run_folder(spark, "corpus/tokens")
    write_tokens(docs, path, tokenizer_file(), keep=("source", "lang"))
    return read_tokens(spark, path).select("doc_id", "source", "lang", "n_tokens", F.col("_metadata.file_path").alias("file"))


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("source_mix", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
