"""From raw documents to token ids: filter, remove repeats, decontaminate, encode.

``run`` applies the stages in order.  Each works on what the one before kept,
which is written to the shared checkpoint folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import byte_bpe, decontaminate, line_dedup, quality_rules, simhash
from tierline.llm.text import read_bytes, tokenizer_path
from tierline.session import Scratch


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules accept."""
    return quality_rules.keep_good_texts(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines they share with earlier ones; those left empty go."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text (packed 32-bit integers), and whether decoding them gives the text back."""
    ranks = read_bytes(tokenizer_path("byte_bpe_50k.tiktoken"))
    coded = byte_bpe.encode(docs, ranks, keep=["doc_id", "lang", "source"], check=True)
    return coded.select(
        "row.doc_id", "row.lang", "row.source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.col("decodes").alias("decodes_exactly"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_items),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
