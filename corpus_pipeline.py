"""Corpus pipeline: language filtering, line deduplication, near-duplicate removal, source mixing and tokenization.

Each stage consumes the previous stage's output. All stages except the last return ``DOCUMENT_COLUMNS``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm import language, lines, pieces, queries
from roomtide.llm.frames import Workspace, prevent_broadcast
from roomtide.llm.jaccard import JaccardJoin
from roomtide.session import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop unidentified documents, including null and empty ones.

    The language dictionaries are trained on the corpus's own labels, so an unlabeled corpus yields no rows.
    """
    predictions_df = language.identify_language(
        docs.select(DOCUMENT_COLUMNS), language.train_dictionaries(docs)
    )
    return (
        predictions_df.filter(~F.col("rejected"))
        .withColumn("lang", F.col("lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents left blank as a result. Null and empty texts pass through unchanged."""
    deduped_df = lines.deduplicate_lines(docs.select(DOCUMENT_COLUMNS))
    filtered_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster.

    Texts with no words are kept. Rows with a null ``doc_id`` are dropped.
    """
    canonical_df = prevent_broadcast(
        JaccardJoin().groups(docs).filter("doc_id = component_id")
    )
    return (
        docs.select(DOCUMENT_COLUMNS)
        .join(canonical_df, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents sampled for the balanced mixture.

    A null source or language is treated as its own category. Rows with a null ``doc_id`` are dropped.
    """
    sampled_df = prevent_broadcast(
        queries.sample_balanced_mixture(docs).filter("selected")
    )
    return docs.select(DOCUMENT_COLUMNS).join(sampled_df, "doc_id", "left_semi")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and flag whether it round-trips. Null text yields null ids."""
    encoded_df = pieces.encode(docs, queries.load_vocabulary())
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``documents.parquet``. Each result goes to the shared work folder; only the last stays."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
