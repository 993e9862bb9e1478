"""Run each operator with its production settings on a directory of ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from addressflow.llm.bpe import BpeCodec
from addressflow.llm.collocations import (
    PhraseCounts,
    top_phrases_per_language,
    score_phrases,
)
from addressflow.llm.decontamination import find_contamination
from addressflow.llm.exact_dedup import find_duplicate_groups
from addressflow.llm.language import LanguageIdentifier
from addressflow.llm.main_text import fit_page_model, main_text
from addressflow.llm.near_dedup import find_near_duplicate_groups
from addressflow.llm.page_layouts import training_pages
from addressflow.llm.quality import fit_quality_model, quality_score
from addressflow.llm.ranked_search import build_index, search
from addressflow.llm.secret_scan import INFERRED, RULES, SecretScanner
from addressflow.llm.substring_dedup import remove_duplicate_substrings
from addressflow.llm.token_counts import length_histogram, length_profile
from addressflow.llm.token_store import read_token_store, write_token_store
from addressflow.llm.tokenizer import TokenizerFile
from addressflow.session import new_scratch_folder
from addressflow.sources.dataset import table_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, where the largest id is the one to keep."""
    return find_duplicate_groups(read_corpus(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate component at 85% shingle similarity."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir), threshold=0.85)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    contamination = find_contamination(read_corpus(spark, data_dir), benchmark)
    return contamination.withColumn(
        "item_ids", expr("array_join(matches.item_id, ',')")
    ).drop("matches")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a hash of rule matches, and all spans as a string."""
    docs = read_corpus(spark, data_dir)
    scanned = docs.select(
        "doc_id", SecretScanner.fit(docs).spans(with_names=True).alias("found")
    )
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    rule_spans_expr = spans_template.format(
        f"filter(found, span -> span.kind <> '{INFERRED}')"
    )
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found.kind, kind -> kind = '{rule}'))) n_{rule}"
            for rule in RULES
        ),
        f"sha2({rule_spans_expr}, 256) AS base_sha256",
        f"{spans_template.format('found')} AS spans",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, training on common layouts and the table's own markup."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_page_texts(pages, training_pages(pages))


def extract_page_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Extract each page's main text with a model trained on ``labelled_pages``."""
    texts = pages.select(
        "page_id", "url", main_text(fit_page_model(labelled_pages)).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _fold_index(3) == 1
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _fold_index(5) == 0
    prediction = LanguageIdentifier.fit(docs.filter(~held_out)).identify()
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.rejected",
        "found.cross_entropy",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir)
    round_tripped = BpeCodec.fit(docs, TokenizerFile.read(TOKENIZER)).round_trip(docs)
    return round_tripped.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and retained tokens for each tokenized length."""
    docs = read_corpus(spark, data_dir)
    return length_profile(length_histogram(docs, TokenizerFile.read(TOKENIZER)))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    docs = read_corpus(spark, data_dir)
    path = new_scratch_folder(spark)
    write_token_store(docs, TokenizerFile.read(TOKENIZER), path, END_OF_DOCUMENT)
    stored = read_token_store(spark, path)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = build_index(read_corpus(spark, data_dir))
    return search(index, read_corpus(spark, data_dir, "benchmark"), k=10)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and those duplicating an earlier document, and hash the rest."""
    deduplicated = remove_duplicate_substrings(
        read_corpus(spark, data_dir), min_words=13
    )
    normalized_text = r"trim(regexp_replace(text, r'\s{2,}|[\x09-\x0D]', ' '))"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 phrases per language by association score."""
    counts = PhraseCounts.of(read_corpus(spark, data_dir), max_words=4, min_count=30)
    top_phrases = top_phrases_per_language(score_phrases(counts), n=2_000)
    return top_phrases.selectExpr(
        *(
            "lang",
            "rank",
            "phrase",
            "count AS a",
            "first_count AS l",
            "rest_count AS r",
        ),
        *("n_words AS n", "score"),
    )


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
