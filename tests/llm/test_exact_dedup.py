"""Test exact deduplication against a simple group-by, including spills and hash collisions."""

import hashlib
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from addressflow.llm import exact_dedup, expected_sql, queries
from addressflow.llm.exact_dedup import (
    SpillableBucket,
    ContentHashTable,
    Record,
    find_duplicate_groups,
    drop_exact_duplicates,
)
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sql_rows,
    with_clashing_columns,
)


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = sql_rows(data_dir, expected_sql.EXACT_DEDUP)
    assert rows_of(queries.exact_dedup(spark, data_dir)) == expected


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 2_000])
def test_duplicate_groups_are_unaffected_by_spilling(spark, rng, table_bytes):
    long_text = prose(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        long_text.upper(),
        long_text + " ",
        *["A hot text"] * 300,
    ]
    texts += rng.choices([prose(rng, 12) for _ in range(400)], k=600)
    rng.shuffle(texts)
    docs = documents(spark, texts)
    expected = reference_exact_dedup(texts)
    assert rows_of(find_duplicate_groups(docs, table_bytes)) == expected
    expected_deduped = [
        (doc_id, texts[doc_id]) for doc_id, _, _, is_kept, _ in expected if is_kept
    ]
    assert (
        rows_of(drop_exact_duplicates(docs, table_bytes), "doc_id", "text")
        == expected_deduped
    )


def test_bucket_repartitions_to_fit_memory_and_deletes_spill_files(tmp_path):
    with SpillableBucket(table_bytes=1_000, spill_folder=str(tmp_path)) as bucket:
        for doc_id in range(1_200):
            bucket.add(Record(b"text %d" % (doc_id % 400), doc_id, 1, [doc_id]))
        merged, max_spills = [], 0
        for record in bucket.distinct():
            merged.append((record.doc_id, record.copies, record.tickets[0]))
            max_spills = max(max_spills, len(list(tmp_path.iterdir())))
    assert sorted(merged) == [(doc_id, 3, doc_id) for doc_id in range(800, 1_200)]
    assert max_spills >= 2 and not list(tmp_path.iterdir())


def test_hash_collisions_do_not_merge_distinct_texts(monkeypatch):
    monkeypatch.setattr(exact_dedup.xxhash, "xxh3_64_intdigest", lambda content: 5)
    table = ContentHashTable()
    for doc_id in range(60):
        table.add(Record(b"%d" % (doc_id % 20), doc_id, 1, [doc_id]))
    assert sorted((r.doc_id, r.copies) for r in table.drain()) == [
        (n, 3) for n in range(40, 60)
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (None, "a"), (None, "b")]
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "kept", "id", "row", "ticket"
    )
    assert rows_of(
        find_duplicate_groups(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, True),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, "b", "theirs"), (2, "A", "theirs")]
    assert rows_of(deduped_df, "doc_id", "text", "kept") == expected


def test_drops_duplicate_even_if_another_row_with_same_id_is_kept(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "A"),
        (3, "c", "en"),
        (3, "C", "de"),
        (4, None),
        (4, ""),
    ]
    expected = [(1, "b", None), (2, "A", None), (3, "c", "en"), (4, "", None)]
    for input_rows in (rows, rows[::-1]):
        deduped_df = drop_exact_duplicates(
            frame(spark, DOCUMENTS, input_rows).coalesce(1)
        )
        assert rows_of(deduped_df, "doc_id", "text", "lang") == expected


def test_preserves_row_values_and_shuffles_once(spark):
    # The bytes 0x80 and 0xFF are deliberately invalid UTF-8.
    docs = spark.range(3).selectExpr(
        "string(X'80') AS others",
        "concat(id, string(X'FF')) AS text",
        "int(id) AS doc_id",
        "map('k', array(id, NULL)) AS `a.b`",
        "if(id = 1, NULL, named_struct('at', TIMESTAMP '2025-03-30 02:30:00.000001')) AS route",
        "TIMESTAMP_NTZ '2025-01-01 12:00:00' AS seen_at",
        "array(double('nan'), 0.1D) AS scores",
        "1.50BD AS price",
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    compare_exprs = "to_json(struct(*))", "hex(text)", "hex(others)"
    assert rows_of(deduped_df.selectExpr(*compare_exprs)) == rows_of(
        docs.selectExpr(*compare_exprs)
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Range") == 1


def test_long_texts_are_emitted_in_small_batches():
    rows = ((bytes(400_000),) for _ in range(10))
    batches = exact_dedup._as_batches(rows, pa.schema({"text": pa.binary()}))
    assert list(map(len, batches)) == [3, 3, 3, 1]


def test_spill_files_use_arrow_compatible_uri_scheme(tmp_path, monkeypatch):
    requested_uris = []

    def from_uri(uri):
        requested_uris.append(uri.rpartition("/")[0])
        return LocalFileSystem(), f"{tmp_path}/{len(requested_uris)}"

    monkeypatch.setattr(exact_dedup, "FileSystem", SimpleNamespace(from_uri=from_uri))
    with SpillableBucket(table_bytes=1, spill_folder="s3a://made-up/shared") as bucket:
        bucket.add(Record(b"a", 1, 1, [1]))
        bucket.add(Record(b"b", 2, 1, [2]))
    assert requested_uris == ["s3://made-up/shared"]


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert (
        find_duplicate_groups(docs).count() == drop_exact_duplicates(docs).count() == 0
    )
