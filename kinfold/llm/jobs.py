"""Jobs that run the corpus operators on a directory of Parquet tables: ``documents``, ``pages`` and ``embeddings``."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.bpe import ByteBpe
from kinfold.llm.capture_index import build_capture_index
from kinfold.llm.columns import extract_words
from kinfold.llm.fingerprints import BottomKSketcher, sketch_to_hex
from kinfold.llm.hard_negatives import MiningConfig, mine_hard_negatives
from kinfold.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from kinfold.llm.language import LanguageModel
from kinfold.llm.line_dedup import LineDedupConfig, dedup_lines
from kinfold.llm.mixing import MixLevel, MixConfig, mix_sources
from kinfold.llm.periodic_runs import find_runs
from kinfold.llm.quality import apply_quality_rules
from kinfold.llm.secret_scan import PATTERNS, scan_secrets
from kinfold.llm.sharding import assign_slots, compute_shard
from kinfold.llm.token_counts import TokenCounter
from kinfold.llm.warc import read_warc, write_warc
from kinfold.workspace import materialize, resolve_output_folder

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Curated sources by domain. All other sources map to "web".
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}

TRAINING_MIX = MixConfig(
    levels=(
        MixLevel("domain", {"web": 0.45, "books": 0.2, "news": 0.2, "science": 0.15}),
        MixLevel("lang", {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}, default=0.02),
        MixLevel("source"),
    ),
    max_epochs=2,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table of labelled vectors."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        F.size(filter_by_kind("literal")).cast("long").alias("n_literal"),
    )


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """Add the columns that ``TRAINING_MIX`` needs: the source's ``domain`` and the word count as ``n_tokens``."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    n_tokens = F.size(extract_words("text")).cast("long")
    return docs.withColumns(
        {"domain": F.coalesce(*domain_cases, F.lit("web")), "n_tokens": n_tokens}
    )


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Build the training mix, with one row for each time a document is sampled."""
    docs = with_mixing_columns(read_documents(spark, data_dir))
    return mix_sources(
        docs.select("doc_id", "domain", "lang", "source", "n_tokens"), config
    )


def token_digest_columns() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and the ``decoded`` bytes."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document and decode it again, keeping digests of both results."""
    tokenizer = ByteBpe.from_rank_file(VOCABULARY_FILE, tokenizer_dir)
    return tokenizer.round_trip(read_documents(spark, data_dir)).select(
        "doc_id", *token_digest_columns()
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, plus its shard if one more shard were added."""
    header_bytes = 16
    payload = F.coalesce("text", F.lit("")).cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(payload).cast("long") + header_bytes).alias("size"),
        F.crc32(payload).alias("text_crc32"),
    )
    sharded = records.withColumns(
        {
            "shard": compute_shard("doc_id", num_shards),
            "grown_shard": compute_shard("doc_id", num_shards + 1),
        }
    )
    slotted = assign_slots(materialize(sharded), tie_break=["text_crc32"])
    return slotted.select(
        *records.columns, F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and result. ``base_failed`` flags too-short or mostly repetitive text."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["too_short", "repeated_words"])
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("reasons"),
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines that duplicate an earlier line, returning each document's text and the number of lines removed."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"), config)


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=3, threshold=0.9),
) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir), similarity)


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawled_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Write one crawl's pages to ``warc`` with payloads deduplicated, then read the files back and index them."""
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    warc_dir = resolve_output_folder(spark, output, "warc")
    write_warc(pages.withColumn("captured_at", F.lit(crawled_at)), warc_dir)
    index = build_capture_index(read_warc(spark, warc_dir, with_payloads=False))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "visit",
        "position",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on two thirds of the documents and predict on all, including the ``held_out`` third."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    predictions = model.identify(docs.select("doc_id", "held_out", "text"))
    spans = F.transform(
        "lang_spans",
        lambda span: F.concat_ws(":", span["lang"], span["start"], span["end"]),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.array_join(spans, ",").alias("spans"),
    )


def evaluate_fingerprint_robustness(
    docs: DataFrame,
    edit: Callable[[Column, Column], Column],
    sketcher: BottomKSketcher = BottomKSketcher(),
) -> DataFrame:
    """Measure how well fingerprints distinguish an edited copy of each text from the next document's text.

    The edited copy is ``edit(text, next_text)``. Returns one row per input row, treating null text as empty. Null and
    duplicate IDs are ordered as in :meth:`BottomKSketcher.compare_with_next`.
    """
    text = F.coalesce("text", F.lit(""))
    original_sketch = F.col("sketch")
    edited_sketch = F.col("edited_sketch")
    paired = sketcher.compare_with_next(docs.select("doc_id", "text"))
    edited = paired.withColumn("edited", edit(text, F.col("next_text")))
    return edited.withColumn("edited_sketch", sketcher.sketch("edited")).select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch_to_hex(original_sketch).alias("fingerprint"),
        sketch_to_hex(edited_sketch).alias("edited_fingerprint"),
        sketcher.resemblance(original_sketch, edited_sketch).alias("near_edited"),
        "near_next",
        sketcher.containment(original_sketch, edited_sketch).alias(
            "contained_in_edited"
        ),
        sketcher.distinct_count(original_sketch).alias("n_shingles"),
    )


def build_training_triplets(
    embeddings: DataFrame, anchor_step: int = 100, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine positives and hard negatives from all vectors for anchors whose ID is a multiple of ``anchor_step``."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % anchor_step == 0, config)


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    context_tokens: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    token_counts = TokenCounter.from_file(tokenizer, tokenizer_dir).count(
        read_documents(spark, data_dir)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of the runs and the collapsed text."""
    ranked_runs = F.transform(
        "runs", lambda run: F.struct((-run["length"]).alias("rank"), run.alias("run"))
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    docs_with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "longest", F.array_min(ranked_runs)["run"]
    )
    return docs_with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
