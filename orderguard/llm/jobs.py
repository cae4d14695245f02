"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.llm import (byte_bpe, decontamination, exact_copies, language_id, quality_classifier, quality_rules,
                            secret_scan, sharding, similarity_join, source_divergence, token_files, url_filter, whitening)
from orderguard.session import work_dir

N_SHARDS = 24
#: (verdict, host, path prefix) of sites whose pages are known.
SITE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: A document needs at least this many words, and at most this share of them in repeated windows.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _remainder(divisor: int):
    """Deals documents into folds that hold whatever the number of documents."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three of four folds."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where the texts hold secrets: counts and a digest of the known formats, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.fit_character_models(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, ratios)
    of_kind = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
                        F.sha2(secret_scan.describe_spans(F.col("known_secrets")).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.describe_spans(F.col("secrets")).alias("spans"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token ids, and read every document's ids back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).drop("ids")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, with near equal bytes per shard."""
    records = sharding.measured(read_table(spark, folder, "documents")).checkpoint()
    placed = sharding.shard_records(records, work_dir(spark, "shard-map"), N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the rules on length, repetition and lines, with the counts behind it."""
    judged = quality_rules.apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("lines_pass")).alias("kept"), "lost_share")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed, by site rules and by mined token combinations."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels of two of three folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    labels = (read_table(spark, folder, "labels").where(~held_out & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    model = quality_classifier.fit_quality_model(docs.join(labels, "doc_id"))
    scored = quality_classifier.score_quality(docs.withColumn("held_out", held_out), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.encode_and_decode(read_table(spark, folder, "documents"),
                                      tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("ids", "decoded")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, exactly or with other numbers, names and units."""
    return decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("document")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity_join.shingle_components(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the leading components of all embeddings, one row per component."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    vectors = whitening.usable_vectors(table).select("embedding")
    model = whitening.fit_whitening(vectors)
    shares = F.array(*[F.lit(float(v / model["total"])) for v in model["variances"]]).cast("array<double>")
    return (whitening.whiten(table, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model["n"]).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and by which terms."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents").select("lang", "source", "text"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = exact_copies.mark_exact_copies(docs.withColumn("text_sha256", F.sha2(exact_copies.one_space(F.col("text")).cast("binary"), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
