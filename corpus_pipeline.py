"""From raw documents to token ids: language, copies, benchmark passages, secrets, encoding.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` applies them in
order, writing each result as Parquet so that a lost executor costs one stage at most.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.llm import byte_bpe, decontamination, jobs, language_id, secret_scan, similarity_join
from orderguard.llm.frames import sized
from orderguard.session import work_dir

#: A document whose likeliest language has a lower probability is rejected.
LEAST_LANGUAGE_SCORE = 0.5


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus has labels for; texts without letters go."""
    packed = docs.select(F.struct("*").alias("document"), "text")
    judged = language_id.identify_language(packed, language_id.fit_language_model(docs))
    return judged.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Equal rows count as copies too; documents without an id all stay.
    """
    groups = similarity_join.shingle_components(docs.select("doc_id", "text")).where("doc_id is not null")
    groups = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    odd = groups.where("first < doc_id or n > 1").select("doc_id", (F.col("first") == F.col("doc_id")).alias("leads")).checkpoint()
    single = docs.join(sized(odd), "doc_id", "left_anti")
    repeated = docs.join(sized(odd.where("leads")), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_passages(docs, jobs.read_table(spark, folder, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark and n_chars counted anew."""
    ratios = secret_scan.fit_character_models(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs.select(F.struct("*").alias("document"), "text"), ratios)
    masked = found.withColumn("text", secret_scan.without_secrets(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("document.n_chars"))
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return masked.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def as_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the text decoded from them."""
    return byte_bpe.encode_and_decode(docs, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep_texts=True).drop("decoded")


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret masking", with_secrets_masked),
    ("byte-level BPE encoding", as_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, path = jobs.read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
