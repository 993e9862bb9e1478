"""Test the corpus jobs through the CLI. All pages and the single credential are synthetic."""

import os

import pytest

from addressflow.llm.cli import main
from addressflow.llm.queries import TOKENIZER
from addressflow.llm.token_store import read_token_store
from tests.helpers import frame, rows_of
from tests.llm.corpus import DOCUMENTS, documents, replace_random_words, prose


@pytest.fixture
def table(tmp_path):
    def write_table(name, df):
        df.write.parquet(path := f"{tmp_path}/{name}")
        return path

    return write_table


@pytest.fixture
def job(tmp_path):
    def run_job(name, input_path, *options):
        main(
            [
                name,
                "--input",
                input_path,
                "--output",
                output_path := f"{tmp_path}/{name}",
                *options,
            ]
        )
        return output_path

    return run_job


def test_filter_jobs_can_be_chained(spark, rng, table, job):
    item = prose(rng, 30)
    clean_texts = [prose(rng, 200) for _ in range(20)]
    low_quality_texts = [
        prose(rng, 200).upper().replace(" ", "$$$ ") for _ in range(20)
    ]
    dirty_texts = [
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 2),
        "12345",
        f"{prose(rng, 90)} {item}",
        *low_quality_texts,
    ]
    pages = [
        (n, "", f"<article><p>{text}</article>")
        for n, text in enumerate(clean_texts + dirty_texts)
    ]
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(24, 44)]
    options = {
        "extract": [],
        "language": [
            "--labelled",
            table("known", frame(spark, DOCUMENTS, [(0, item, "ka")])),
        ],
        "dedup": [],
        "near-dedup": ["--threshold", "0.85"],
        "decontaminate": [
            "--benchmark",
            table("items", frame(spark, "item_id BIGINT, text STRING", [(0, item)])),
        ],
        "quality": [
            "--labels",
            table("marks", frame(spark, "doc_id LONG, quality INT", labels)),
        ],
    }
    path = table(
        "pages", frame(spark, "page_id BIGINT, url STRING, html STRING", pages)
    )
    for name in options:
        path = job(name, path, *options[name])
    assert rows_of(spark.read.parquet(path), "doc_id") == [(n,) for n in range(1, 21)]


def test_token_jobs_report_consistent_counts(spark, table, job):
    docs_path = table("docs", documents(spark, ["tea for two", None]))
    tokenizer_args = "--tokenizer", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    for name in ("encode", "count-tokens"):
        assert rows_of(
            spark.read.parquet(job(name, docs_path, *tokenizer_args)), "n_tokens"
        ) == [(0,), (3,)]
    store_df = read_token_store(
        spark, job("store-tokens", docs_path, *tokenizer_args, "--end-id", "2")
    )
    assert rows_of(store_df, "start", "n_tokens") == [(0, 4), (4, 1)]


def test_reports_secrets_and_does_not_overwrite_existing_output(spark, table, job):
    docs_path = table("docs", documents(spark, ["token=madeupforthetest", "nothing"]))
    secrets_path = job("secrets", docs_path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["dedup", "--input", docs_path, "--output", secrets_path])
    assert rows_of(spark.read.parquet(secrets_path)) == [(0, "assign", 6, 22)]


def test_cut_repeats_index_search_and_collocations_jobs(spark, table, job):
    docs_path = table(
        "docs",
        documents(spark, ["green tea, green tea", "green tea, green tea or milk"]),
    )
    deduped_path = job("cut-repeats", docs_path, "--min-words", "4")
    queries_path = table(
        "asked", frame(spark, "item_id BIGINT, text STRING", [(0, "Tea"), (1, "milk")])
    )
    hits_df = spark.read.parquet(
        job("search", job("index", deduped_path), "--queries", queries_path)
    )
    assert rows_of(hits_df, "item_id", "doc_id") == [(0, 0), (1, 1)]
    collocations_df = spark.read.parquet(
        job("collocations", docs_path, "--min-count", "2")
    )
    assert rows_of(collocations_df, "phrase", "count") == [("green tea", 4)]
