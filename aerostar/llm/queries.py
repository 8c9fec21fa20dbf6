"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import (
    byte_bpe, embeddings, language_model, ngram_join, packing, quality, source_divergence, token_counts, token_files,
    toxicity, warc)
from aerostar.llm.storage import stored
from aerostar.llm.tokens import rank_file

TOKENIZER = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _in_held_out_fold() -> Column:
    """A quarter of all documents, by a checksum of their id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Toxicity model learnt from the labelled documents outside the held-out fold."""
    return toxicity.fit(docs, labels.where(~_in_held_out_fold()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select("doc_id", _in_held_out_fold().alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by the multilingual vocabulary and decoded again, as digests of both."""
    ranks = rank_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document length in tokens, taken as a context limit: totals at, above and cut to it."""
    lengths = token_counts.token_lengths(_table(spark, tables_dir, "documents"), rank_file(TOKENIZER))
    return token_counts.length_histogram(lengths)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base statistics of every document and whether it is kept."""
    return quality.judge_documents(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return packing.pack(_table(spark, tables_dir, "documents"), rank_file(TOKENIZER))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of links and group of every embedding, at a cosine of 0.9."""
    return embeddings.similar_vectors(_table(spark, tables_dir, "embeddings"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean logarithmic score of every document under the n-gram model of all documents."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"), rank_file(TOKENIZER))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back through the index, and describe each record."""
    index = warc.write_archives(_table(spark, tables_dir, "pages"))
    read = warc.read_records(index).select(
        "page_id", "record_type", "refers_to", "digest", F.length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1"))
    read = stored(read, "records-read")
    responses = read.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("sha1").alias("digest"), F.col("bytes").alias("of_response")).dropDuplicates()
    revisits = read.where("record_type = 'revisit'").join(responses, ["refers_to", "digest"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (
        read.where("record_type = 'response'").select("page_id", F.col("bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"),
                                                      "record_type", "refers_to")
        .unionByName(revisits.select("page_id", F.col("of_response").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                                     "record_type", "refers_to")).select(columns))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of every document: three-word shingles, Jaccard similarity of 0.9."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"), 0.9, 3)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of every source lie from other sources and from its language, and which words tell it apart."""
    return source_divergence.audit_sources(_table(spark, tables_dir, "documents"))


def documents_from_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to compressed files, read them back, and describe each document."""
    files = token_files.write_token_files(_table(spark, tables_dir, "documents"), rank_file("word_bpe_49k.json"), end_id=2)
    read = token_files.read_documents(token_files.list_documents(files), token_files.reading_tasks(files))
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
