"""From raw documents to subword ids: the cleaning stages of a training corpus, one after the other.

Each stage reads what the one before it wrote, and works on all of it. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.llm import benchmark_leaks, pieces, quality, repeats, set_join
from wxspark.llm.select_ids import select_ids
from wxspark.sources.staging import stage
from wxspark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge(docs.select("doc_id", "text", "lang"))
    # Written first: a filter on the verdict would repeat all measures below it.
    judged = judged.select("doc.doc_id", *judged.columns[1:]).checkpoint()
    return select_ids(docs, judged.where("not kept"), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by nearly equal five-word shingle sets, keep the one with the smallest id."""
    groups = set_join.similar_groups(docs, size=5, percent=80)
    return select_ids(docs, groups.where("doc_id <> component_id"), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the texts; every document stays."""
    return repeats.remove_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = benchmark_leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return select_ids(docs, leaks, "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword ids of each document (packed 32-bit integers), their number, and the text decoded from them."""
    coded = pieces.encode_decode(docs, pieces.model_path())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("subword pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; results between stages go to the checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
