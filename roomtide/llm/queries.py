"""Queries that run each operator with production parameters on a full table, read from ``<table>.parquet``."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm import (
    embedding_dedup,
    extraction,
    language,
    lines,
    mixing,
    pieces,
    pseudonyms,
    quality,
)
from roomtide.llm.jaccard import JaccardJoin
from roomtide.llm.neighbours import ProjectionSearch, nearest_neighbours
from roomtide.session import materialize, repartition_small_scan

# Square roots of the observed proportions upweight rare sources, languages and topics without letting them dominate.
MIX_TARGETS = {"source": 0.5, "lang": 0.5, "topic": 0.5}
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PSEUDONYM_SECRET_CONF = "spark.roomtide.pseudonyms.secret"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def holdout_fold(num_folds: int) -> Column:
    """Return a document's holdout fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    return JaccardJoin().groups(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on the labels of two of three folds and flagging the third as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = holdout_fold(3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    weights = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    scored = quality.score_quality(repartition_small_scan(docs), weights, labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds and flagging the fifth as ``held_out``."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    held_out = holdout_fold(5) == 0
    predictions = language.identify_language(
        docs, language.train_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus from each document."""
    return lines.deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    return extraction.extract_text(pages).select("page_id", "url", "text", "n_chars")


def sample_balanced_mixture(docs: DataFrame) -> DataFrame:
    """Flag the documents selected for a sample of half the corpus's words, balanced by source, language and topic."""
    derived_cols = mixing.keyword_topic("text").alias("topic"), mixing.word_count(
        "text"
    ).alias("n_tokens")
    return mixing.sample_mixture(
        materialize(docs.select("doc_id", "source", "lang", *derived_cols)), MIX_TARGETS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is selected for the training mix."""
    return sample_balanced_mixture(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, linking pairs with cosine similarity >= 0.93."""
    return embedding_dedup.group_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, ProjectionSearch()
    )
    return neighbours.orderBy("query_id", "rank")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``spark.roomtide.pseudonyms.secret``."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if key is None:
        log.warning(
            "%s is not set: a public trial key is used, and anyone can undo these pseudonyms",
            PSEUDONYM_SECRET_CONF,
        )
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), "trial" if key is None else key
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )


def load_vocabulary(model_path: str | None = None) -> pieces.Vocabulary:
    """Load the vocabulary from ``model_path``, defaulting to the standard model file in ``$TOKENIZER_DIR``."""
    return pieces.Vocabulary.load(
        model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids. ``round_trip`` is true if decoding reproduces the original text."""
    encoded = pieces.encode(
        repartition_small_scan(read_table(spark, data_dir, "documents")),
        load_vocabulary(model_path),
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")
