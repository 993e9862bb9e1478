"""Corpus pipeline from raw documents to token ids: filter by language, deduplicate, decontaminate, encode.

Each stage reads the previous stage's output, and its result is checkpointed to the shared directory
before the next stage starts. All stages except the last return their input columns unchanged.

Null or empty texts have no language and are dropped by the first stage. The second stage keeps one
of each set of duplicate rows. A null id sorts lowest among exact duplicates and is never treated as
a near duplicate. Texts are never truncated, extra columns are passed through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from addressflow.llm.bpe import BpeCodec
from addressflow.llm.decontamination import drop_contaminated
from addressflow.llm.exact_dedup import drop_exact_duplicates
from addressflow.llm.language import LanguageIdentifier
from addressflow.llm.near_dedup import drop_near_duplicates
from addressflow.llm.queries import TOKENIZER, read_corpus
from addressflow.llm.tokenizer import TokenizerFile
from addressflow.session import releasing_stages, new_scratch_folder
from addressflow.sources.folders import list_active_folders, write_snapshot
from addressflow.sources.tables import Table

# Spark's default batch sizes assume short rows. Batches of full texts would take hundreds of MB.
_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus's own labels and drop the documents it rejects."""
    _use_small_batches(spark)
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest id in each group."""
    _use_small_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's smallest id."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    _use_small_batches(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded text."""
    _use_small_batches(spark)
    encoded_df = BpeCodec.fit(docs, TokenizerFile.read(TOKENIZER)).round_trip(docs)
    digest_exprs = (
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded_df.selectExpr("doc_id", "n_tokens", *digest_exprs, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is checkpointed under its name in ``work_dir``, which defaults to a new
    subdirectory of the shared directory. Completed stages are skipped, so an interrupted job resumes
    where it stopped. Raises ``ValueError`` if ``work_dir`` was used with different input files.
    """
    docs = read_corpus(spark, sf_dir)
    if work_dir:
        _register_input_files(work_dir, docs)
    work_dir = work_dir or new_scratch_folder(spark)
    for name, transform in STAGES:
        if not list_active_folders(spark, path := f"{work_dir}/{name}"):
            with releasing_stages(spark):
                write_snapshot(transform(spark, docs, sf_dir), path)
        docs = spark.read.parquet(*list_active_folders(spark, path))
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Apply any batch size settings not already set on the session. They do not affect results."""
    for key, value in _SMALL_BATCHES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _register_input_files(work_dir: str, docs: DataFrame) -> None:
    """Write an input file manifest to ``work_dir``, or validate against the existing one."""
    files_df = docs.selectExpr("_metadata.file_path", "_metadata.file_size").distinct()
    manifest = Table(
        docs.sparkSession, f"{work_dir}/input", "file_path STRING, file_size BIGINT"
    )
    manifest_df = (
        manifest.read()
        if list_active_folders(manifest.spark, manifest.path)
        else manifest.replace(files_df)
    )
    if (
        not manifest_df.subtract(files_df)
        .union(files_df.subtract(manifest_df))
        .isEmpty()
    ):
        raise ValueError(f"{work_dir} holds the stages of other documents")
