"""Production settings for domain mixing and tokenization, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from chartroom.llm.mixing import Mixture, fit_sampling_rates, with_domains
from chartroom.llm.subwords import train_classifier
from chartroom.llm.tables import read_labelled_documents
from chartroom.llm.tokens import tokenize_pieces, get_tokenizer_path, with_token_counts
from chartroom.scaling.scratch import materialize

LOW_QUALITY = "low quality"
LOW_QUALITY_WEIGHT = 0.05

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 4096


def balance_domains(
    docs: DataFrame, input_dir: str, *, in_training_tokens: bool = False
) -> Mixture:
    """Fit sampling rates so that low-quality text is 5% of the tokens and the rest is split evenly across languages.

    The domains are learned from the labelled documents in ``input_dir``: one for low-quality documents, and one
    per language for the rest. The corpus size is preserved, so rarer domains are upsampled more. The weight of a
    language missing from the corpus goes to the other languages. Tokens are words unless ``in_training_tokens`` is set.
    """
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    labelled = read_labelled_documents(docs.sparkSession, input_dir).select(
        "text", domain.alias("label")
    )
    classifier = train_classifier(labelled, letters_only=False)
    languages = [label for label in classifier.labels if label != LOW_QUALITY]
    weights = {
        label: (
            (1 - LOW_QUALITY_WEIGHT) / len(languages)
            if label in languages
            else LOW_QUALITY_WEIGHT
        )
        for label in classifier.labels
    }
    classified = with_domains(
        docs, classifier, _with_token_counts if in_training_tokens else None
    )
    return fit_sampling_rates(classified, weights, pinned=[LOW_QUALITY])


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split the token ids into pieces that fit in a training sequence."""
    return tokenize_pieces(
        docs,
        get_tokenizer_path(TOKENIZER_FILE),
        end_id=END_OF_DOCUMENT_ID,
        max_length=SEQUENCE_LENGTH,
    )


def _with_token_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the training token count. Materialized so that no task holds both tokenizer and classifier."""
    return materialize(with_token_counts(docs, get_tokenizer_path(TOKENIZER_FILE)))
