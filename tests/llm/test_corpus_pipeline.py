"""Test that each pipeline stage removes only the documents it targets."""

import pytest

import corpus_pipeline
from addressflow.session import stage
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def write_corpus(spark, corpus_dir, rows, items):
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "kept", "ids", "found", "row"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = frame(spark, "item_id BIGINT, text STRING", list(enumerate(items)))
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs


def test_pipeline_filters_and_encodes_documents(spark, rng, tokenizer, tmp_path):
    item = prose(rng, 30)
    clean_rows = [(n, prose(rng, 200), "ka", "web", 0) for n in range(10, 110)]
    dirty_rows = [
        (1, prose(rng, 50, "zh")),
        (2, None, "ka"),
        (3, clean_rows[0][1].upper(), "ka"),
        (201, replace_random_words(rng, clean_rows[1][1], 2), "ka"),
        (202, f"{prose(rng, 90)} {item} {prose(rng, 90)}", "ka"),
    ]
    clean_rows.insert(0, (None, prose(rng, 200), None, None, None))
    clean_rows.append((200, prose(rng, 200_000), "ka", "web", 0))
    docs = write_corpus(
        spark, tmp_path, [*clean_rows, *dirty_rows, clean_rows[5]], [item]
    )
    for (_, transform), removed_ids in zip(
        corpus_pipeline.STAGES, [[1, 2], [3, 14], [201], [202]]
    ):
        filtered_df = stage(transform(spark, docs, str(tmp_path)))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        assert rows_of(stage(docs.exceptAll(filtered_df)), "doc_id") == [
            (n,) for n in removed_ids
        ]
        docs = filtered_df

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_counts = [
        (n, len(tokenizer.library.encode(text))) for n, text, *_ in clean_rows
    ]
    assert rows_of(encoded_df, "doc_id", "n_tokens") == expected_counts


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    write_corpus(spark, tmp_path, [(n, "text") for n in range(6)], [])
    executed_stages = []

    def run_filters(**conditions):
        def make_filter_stage(name):
            def apply_filter(_spark, docs, _sf_dir):
                executed_stages.append(name)
                return docs.filter(conditions[name])

            return name, apply_filter

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_filters(first="doc_id > 0", second="doc_id < 5 OR raise_error('stopped')")
    assert run_filters(first="doc_id > 0", second="doc_id < 5").count() == 4
    assert executed_stages == ["first", "second", "second"]

    path = f"{tmp_path}/documents.parquet"
    spark.read.parquet(path).limit(1).write.parquet(path, mode="append")
    with pytest.raises(ValueError, match="other documents"):
        run_filters(first="true")


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
