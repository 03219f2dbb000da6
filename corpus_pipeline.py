"""Pipeline from raw documents to token ids: filter, deduplicate lines and documents, mix sources, and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. Handling of nulls, ties, duplicate rows and very long texts follows each stage's
underlying operator. Extra columns are dropped, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.bpe import ByteBpe
from kinfold.llm.jaccard import SimilarityConfig, drop_near_duplicates
from kinfold.llm.jobs import (
    TRAINING_MIX,
    VOCABULARY_FILE,
    read_documents,
    token_digest_columns,
    with_mixing_columns,
)
from kinfold.llm.line_dedup import LineDedupConfig, dedup_lines
from kinfold.llm.mixing import mix_sources
from kinfold.llm.quality import apply_quality_rules
from kinfold.operators.frames import select_without_pushdown
from kinfold.workspace import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return (
        select_without_pushdown(
            apply_quality_rules(docs.select(*COLUMNS)), *COLUMNS, "kept"
        )
        .filter("kept")
        .drop("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with too little text remaining.

    A near-duplicate of the document it shares lines with is dropped entirely, because the next stage could not detect
    it from its edited lines alone. Any other shortened text is rechecked and dropped if it now fails a quality rule.
    """
    deduped_df = select_without_pushdown(
        dedup_lines(docs.select(*COLUMNS), LineDedupConfig(copies=SimilarityConfig())),
        "*",
    )
    is_shortened = F.col("n_exact_lines") + F.col("n_near_lines") > 0
    rechecked_df = apply_quality_rules(
        deduped_df.withColumn("rest", F.when(is_shortened, F.col("text"))), text="rest"
    )
    valid_df = select_without_pushdown(
        rechecked_df, *COLUMNS, (F.col("kept") | ~is_shortened).alias("stays")
    ).filter("stays")
    return valid_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. Documents from scarce sources may appear twice; those with no words are excluded."""
    return mix_sources(with_mixing_columns(docs.select(*COLUMNS)), TRAINING_MIX).select(
        *COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and add a digest of the decoded text to verify the ids."""
    encoded_df = ByteBpe.from_rank_file(VOCABULARY_FILE).round_trip(
        docs.select(*COLUMNS)
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", *token_digest_columns()
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
