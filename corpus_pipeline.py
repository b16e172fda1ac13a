"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory. All but the last preserve the
columns of ``docs``. Each result is materialized as Parquet before the next stage reads it, so losing an executor
recomputes at most part of one stage. Every stage accepts empty input, and extra columns with any name are
passed through until the packing stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from chartroom.llm.jaccard import drop_near_duplicates
from chartroom.llm.language import drop_rejected, train_language_model
from chartroom.llm.mixing import resample
from chartroom.llm.packing import pack_pieces
from chartroom.llm.recipes import (
    SEQUENCE_LENGTH,
    balance_domains,
    build_training_pieces,
)
from chartroom.llm.sentence_dedup import remove_repeated_sentences
from chartroom.llm.tables import read_documents
from chartroom.scaling.scratch import materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identification model on the ``lang`` labels and drop the documents it rejects.

    Texts that are null or contain no letters are dropped, as are all rows if none has a label. Duplicate rows are kept.
    """
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates. Also drops null ids and deduplicates by id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence, and recompute ``n_chars`` if the column exists.

    A document is dropped as blank only if the removal leaves just whitespace. Also drops null ids and deduplicates by id.
    """
    deduplicated = remove_repeated_sentences(_pack_extra_columns(docs))
    filtered = deduplicated.where(
        (size("removed_spans") == 0) | col("text").rlike(r"\S")
    )
    with_char_counts = _unpack_extra_columns(filtered, docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    return with_char_counts.select(*map(_quote_identifier, docs.columns))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each domain's share of packed tokens matches its weight. Texts with no tokens are dropped."""
    mixture = balance_domains(
        _pack_extra_columns(docs), sf_dir, in_training_tokens=True
    )
    return _unpack_extra_columns(resample(mixture.rated), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces with their token ``ids`` into sequences.

    ``copy`` distinguishes the occurrences of a repeated document.
    """
    packed = pack_pieces(
        build_training_pieces(docs), capacity=SEQUENCE_LENGTH, number_copies=True
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


@materialized
def _apply_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all non-text columns in a struct so that operators cannot overwrite them."""
    extra_columns = struct(
        *(_quote_identifier(name) for name in docs.columns if name != "text")
    )
    return docs.select("doc_id", "text", extra_columns.alias("rest"))


def _unpack_extra_columns(nested_docs: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_docs.select("text", "rest.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
