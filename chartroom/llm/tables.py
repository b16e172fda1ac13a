"""Readers for the corpus tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartroom.scaling.parallelism import repartition_small_input


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table from Parquet."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the input has too few files and bytes for Spark to use all cores."""
    docs = read_corpus_table(spark, input_dir, "documents")
    repartitioned = repartition_small_input(docs)
    return (
        docs
        if repartitioned is docs
        or len(docs.inputFiles()) >= spark.sparkContext.defaultParallelism
        else repartitioned
    )


def read_labelled_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``doc_id``, ``text``, ``lang``, ``quality`` and ``toxic`` for the labelled documents.

    Multiple labels for a document are aggregated to the minimum ``quality`` and maximum ``toxic``.
    """
    labels = read_corpus_table(spark, input_dir, "labels")
    worst_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return (
        read_corpus_table(spark, input_dir, "documents")
        .select("doc_id", "text", "lang")
        .join(worst_labels, "doc_id")
    )
