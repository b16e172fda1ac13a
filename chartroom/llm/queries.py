"""Queries that run each operator with its production settings on the full corpus in an input directory."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    crc32,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    sha2,
    size,
    zeroifnull,
)

from chartroom.llm.chat import format_conversations
from chartroom.llm.jaccard import group_similar_documents
from chartroom.llm.language import identify_languages, train_language_model
from chartroom.llm.mixing import sample_copy_count
from chartroom.llm.neighbour_descent import group_near_duplicate_vectors
from chartroom.llm.packing import pack_pieces
from chartroom.llm.periodic_runs import collapse_runs
from chartroom.llm.quality import fit_references, evaluate_quality
from chartroom.llm.recipes import (
    SEQUENCE_LENGTH,
    balance_domains,
    build_training_pieces,
)
from chartroom.llm.removal import count_removed_bytes
from chartroom.llm.search import find_nearest_neighbours
from chartroom.llm.sentence_dedup import remove_repeated_sentences
from chartroom.llm.suffix_dedup import remove_repeated_bytes
from chartroom.llm.tables import (
    read_corpus_table,
    read_documents,
    read_labelled_documents,
)
from chartroom.llm.toxicity import score_toxicity, infer_spans_from_labels, train_tagger
from chartroom.llm.whitening import fit_whitening, whiten


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, input_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_language_model(docs.where(~held_out))
    predictions = identify_languages(read_documents(spark, input_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def chat_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format every conversation for fine-tuning, using the assistant message spans as the loss mask."""
    return format_conversations(read_corpus_table(spark, input_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group."""
    return group_similar_documents(read_documents(spark, input_dir))


def repeated_sentences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, plus the removed byte and span counts."""
    return remove_repeated_sentences(
        read_documents(spark, input_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        count_removed_bytes("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
    )


def domain_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the balanced corpus.

    Each row also has the most likely ``domain`` and that domain's target and achieved token counts.
    """

    def lookup_domain_tokens(tokens_by_domain: dict[str, float]) -> Column:
        return from_json(lit(json.dumps(tokens_by_domain)), "map<string, double>")[
            col("domain")
        ]

    mixture = balance_domains(
        read_documents(spark, input_dir).select("doc_id", "text"), input_dir
    )
    probs = map_values("posteriors")
    domain = get(
        map_keys("posteriors"), array_position(probs, array_max(probs)).cast("int") - 1
    )
    doc_rates = mixture.rated.select(
        "doc_id", "n_tokens", "posteriors", "rate", sample_copy_count().alias("copies")
    )
    token_totals = {
        "target_tokens": lookup_domain_tokens(mixture.targets),
        "achieved_tokens": lookup_domain_tokens(mixture.achieved),
    }
    return doc_rates.withColumn("domain", domain).withColumns(token_totals)


def repeated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes covered by a repeated 100-byte substring, and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_documents(spark, input_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        count_removed_bytes("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours in the corpus, by inner product, of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(col("vec_id") % 20 == 0), embeddings, k=20
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95, and keep one per group."""
    return group_near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings")
    )


def toxic_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A fifth of the documents are ``held_out`` from training."""
    held_out = _in_fold(0, of=5)
    tagger = train_tagger(
        infer_spans_from_labels(
            read_labelled_documents(spark, input_dir).where(~held_out)
        )
    )
    return score_toxicity(read_documents(spark, input_dir), tagger).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences, replacing each piece's token ids with their checksum."""
    pieces = build_training_pieces(read_documents(spark, input_dir))
    checksummed = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, capacity=SEQUENCE_LENGTH)


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document's quality from its counts and its character and word distances to the nearest language."""
    docs = read_documents(spark, input_dir)
    return evaluate_quality(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )


def whitened_embeddings(
    spark: SparkSession, input_dir: str, *, components: int = 4
) -> DataFrame:
    """Return one row for each of the first whitened ``components`` of every valid embedding, numbered from 1.

    ``deviation`` is null if it overflows a long.
    """
    embeddings = read_corpus_table(spark, input_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    whitening = fit_whitening(embeddings, components=components)
    coordinates = posexplode("whitened").alias("place", "whitened")
    return (
        whiten(embeddings, whitening)
        .select("vec_id", "deviation", coordinates)
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(whitening.centre.n).cast("long").alias("n"),
            col("deviation").try_cast("long").alias("deviation"),
            "whitened",
            get(lit(whitening.explained).cast("array<double>"), "place").alias(
                "explained"
            ),
            lit(whitening.identity_error).alias("identity_error"),
        )
    )


def document_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's periodic word runs, and its text with each run collapsed to one period."""
    return collapse_runs(
        read_documents(spark, input_dir).select("doc_id", "text")
    ).drop("text")


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
