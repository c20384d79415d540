"""Jobs on text corpora: each reads the tables of a folder and applies one operator to all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.llm import language as lang_id
from wxspark.llm import benchmark_leaks, licenses, pairwise_quality, pieces, quality, repeats, set_join, source_divergence, target_sampling, toxicity, url_rules
from wxspark.sources.tables import read_table


def subword_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and fingerprint the subword ids of every document, and the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    coded = pieces.encode_decode(docs, pieces.model_path())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = quality.judge(docs)
    return judged.select("doc.doc_id", *judged.columns[1:])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    return licenses.label_documents(read_table(spark, data_dir, "documents"))


def language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell the language of every document, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = lang_id.held_out(F.col("doc_id"))
    found = lang_id.identify(docs, lang_id.learn_samples(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: Host and path rules that are decided by hand.
LISTED = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    URLs end in the number of the document that they show. A page is labelled
    ``block`` where that document is of poor quality or toxic, ``allow`` where it is neither.
    """
    pages, labels = read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    verdicts = labels.select("doc_id", F.when(bad, "block").otherwise("allow").alias("verdict"))
    number = F.try_to_number(F.regexp_extract("url", r"/([0-9]{1,18})(?:[/.?#]|$)", 1), F.lit("9" * 18)).cast("long")
    labelled = pages.select("url", number.alias("doc_id")).join(verdicts, "doc_id").select("url", "verdict")
    listed = spark.createDataFrame(LISTED, "verdict string, host string, path string")
    return url_rules.judge(pages, listed, labelled)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return set_join.similar_groups(read_table(spark, data_dir, "documents"), size=3, percent=90)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, learned from labelled documents outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = lang_id.held_out(F.col("doc_id"))
    scored = toxicity.score(docs, toxicity.learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passages of documents that an earlier document, or the same one, already holds."""
    return repeats.find_repeats(read_table(spark, data_dir, "documents"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that documents hold, edited copies included."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, in proportion to how much their words resemble those of the benchmark."""
    drawn = target_sampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the words of each language's sources with each other, and list those that set a source apart."""
    return source_divergence.audit(read_table(spark, data_dir, "documents"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learned from labelled documents outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = lang_id.held_out(F.col("doc_id"), 5, 0)
    scored = pairwise_quality.score(docs, pairwise_quality.learn(docs, labels.where(~held_out)), 0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
