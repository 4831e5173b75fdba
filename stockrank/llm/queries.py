"""Each operator applied to the whole of its table, reduced to comparable columns."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrank.llm.cross_entropy import loss_difference
from stockrank.llm.decontamination import contamination
from stockrank.llm.embedding_dedup import near_vectors
from stockrank.llm.html_text import extract_text
from stockrank.llm.language_id import identify, learn
from stockrank.llm.minhash_forest import near_duplicates
from stockrank.llm.mixing import mix, word_count
from stockrank.llm.periodic_runs import periodic_runs
from stockrank.llm.separator_scan import document_lengths, write_flat
from stockrank.llm.shard_ring import shard_documents
from stockrank.llm.token_alignment import align_tokens
from stockrank.llm.token_tables import read_tokens, token_index, write_tokens
from stockrank.llm.tokenization import tokenizer_file
from stockrank.llm.url_filter import judge
from stockrank.sources.sinks import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words a mix with weighted sources takes from it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix(docs).select("doc_id", "source", "size", "source_size", "target", taken)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether its address is allowed, and the rule that says so if any."""
    return judge(table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def token_table_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, where its token ids stand in the written corpus, and their checksum."""
    path = run_folder(spark, "corpus/tokens")
    write_tokens(table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_index(read_tokens(spark, path))


def flat_file_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its place and token count as found in flat token files."""
    folder = run_folder(spark, "corpus/flat")
    order = write_flat(table(spark, data_dir, "documents"), folder, tokenizer_file())
    found = document_lengths(spark, order)
    return found.join(order, ["path", "doc_no"]).select("doc_id", "path", "doc_no", "start", "n_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the predicted language, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn(docs.where("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), model).drop("text")


def quality_loss_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how close it is to the documents labelled as good."""
    good = table(spark, data_dir, "labels").where("quality = 1")
    return loss_difference(table(spark, data_dir, "documents"), good)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its main text and the number of characters in it."""
    found = extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of near-duplicates it belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"), percent=85)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, how many others are close to it, and the group they form."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its place in one of 24 shards whose row counts differ by one at most."""
    found = shard_documents(table(spark, data_dir, "documents"), shards=24)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "home")


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how the tokens of a byte-level and of a SentencePiece vocabulary lie over each other."""
    found = align_tokens(table(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs: their number, the longest one, and checksums of all of them and of the text without repeats."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as shorter, r.start, r.period, r.length)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = periodic_runs(docs).withColumn("_longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_longest.start",
        "_longest.length",
        "_longest.period",
        F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
