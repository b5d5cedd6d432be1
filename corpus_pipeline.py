"""From crawled documents to token ids: the stages that make a training corpus.

Each stage takes the documents that the one before it kept. Run on a cluster
with ``run(spark, data_dir)``; each stage's result is written to the shared work
folder, so a lost executor costs no more than the stage in hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import stored
from marketframe.llm.decontaminate import add_leaks
from marketframe.llm.quality import quality_model, score_quality
from marketframe.llm.repeats import remove_repeats
from marketframe.llm.sentencepiece_bpe import encode_decode, model_bytes
from marketframe.llm.simhash import near_duplicates


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).where("score >= 0.3").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id, and of repeated rows one."""
    copies = stored(near_duplicates(docs).where("doc_id > component_id").select("doc_id"), "copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    several = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])  # only these texts are compared
    return kept.join(repeated, "doc_id", "left_anti").unionByName(several).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of 200 bytes or more that occur more than once out of the texts.

    A character of which only some bytes were taken out goes as a whole.
    """
    whole = "replace(make_valid_utf8(cast(kept as string)), '\\uFFFD', '')"
    cut = remove_repeats(docs).withColumn("text", F.expr(f"if(n_removed > 0, {whole}, text)")).withColumn("n_chars", F.expr("cast(length(text) as bigint)"))
    return cut.select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or nearly."""
    return add_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("size(leaks) = 0").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text, and the text that they decode to."""
    return encode_decode(docs, model_bytes())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate documents", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
