"""Tests for query digests on the sample corpus, and for the queries and pipeline on edge cases."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from galeworks.llm import queries
from galeworks.llm.__main__ import main
from galeworks.llm.corpus import read_corpus
from galeworks.llm.piece_sampling import decode, load_vocabulary
from galeworks.runtime import materialize
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    items,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_decontamination import brute_force_contamination, words_of

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def read_column_pairs(data_dir, table):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist()))


def make_data_folder(spark, path, docs, benchmark=()):
    docs.write.parquet(f"{path}/documents.parquet")
    items(spark, benchmark).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_decontamination_query_and_sql_match_brute_force(spark, medium_data):
    reference = brute_force_contamination(
        read_column_pairs(medium_data, "documents"),
        read_column_pairs(medium_data, "benchmark"),
    )
    expected = [
        (*doc, len(hits), len(ids), digest(ids), bool(hits))
        for *doc, hits, ids in reference
    ]
    assert to_sorted_tuples(
        queries.decontamination(spark, medium_data).collect()
    ) == to_sorted_tuples(expected)
    assert any(row[-1] for row in expected)
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
    assert to_sorted_tuples(
        connection.sql(queries.CONTAMINATION_SQL).fetchall()
    ) == to_sorted_tuples(expected)


def test_license_scan_matches_reference_phrase_search(spark, medium_data):
    texts = dict(read_column_pairs(medium_data, "documents"))
    actual = queries.license_scan(spark, medium_data).collect()
    assert len(actual) == len(texts) and any(
        row.labels == "apache,apache-2.0" for row in actual
    )
    for row in actual:
        words = words_of(texts[row.doc_id])
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 4)
        )
        labels_by_pos = {
            pos: PHRASES[ngram] for pos, ngram in ngrams if ngram in PHRASES
        }
        pos_range = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        assert row[1:6] == (
            len(words),
            len(labels_by_pos),
            *pos_range,
            ",".join(sorted({*labels_by_pos.values()})),
        )
        assert set(labels_by_pos.values()) <= set(row.labels.split(","))
        assert 0 <= row.score < 1 and (row.score > 0) == bool(row.labels)


def test_language_id_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_data, tmp_path
):
    ground_truth = {
        row.doc_id: row for row in read_corpus(spark, medium_data).collect()
    }
    held_out_ids = {
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (doc_id, row.text, "leak" if doc_id in held_out_ids else row.lang)
        for doc_id, row in ground_truth.items()
    ]
    predictions = queries.language_id(
        spark, make_data_folder(spark, tmp_path, documents(spark, rows))
    ).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    correct = [
        row.lang_pred == ground_truth[row.doc_id].lang
        for row in predictions
        if row.held_out
    ]
    assert sum(correct) >= 0.99 * len(correct) and "leak" not in {
        row.lang_pred for row in predictions
    }


def test_cli_writes_one_row_per_conversation(spark, small_data, tmp_path):
    main(["chat_format", "--data", small_data, "--output", f"{tmp_path}/chats"], spark)
    written_ids = sorted(
        row.conv_id for row in spark.read.parquet(f"{tmp_path}/chats").collect()
    )
    assert written_ids == sorted(dict(read_column_pairs(small_data, "conversations")))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(120, doc_id, lang)
        for doc_id, lang in enumerate(["en", "de", "fr"] * 20)
    }
    benchmark_text = generate_text(15, "leak")
    unique_line = generate_text(20, "remark")
    dirty_texts = {
        100: "4711 ...",
        101: clean_texts[0],
        102: f"{unique_line}\n{clean_texts[3]}",
        103: f"{clean_texts[6]} extra",
        104: f"{generate_text(60, 104)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, ["en", "de", "fr"][doc_id % 3])
        for doc_id, text in clean_texts.items()
    ]
    docs = documents(spark, rows + list(dirty_texts.items()))
    encoded_df = corpus_pipeline.run(
        spark, make_data_folder(spark, tmp_path, docs, [(1, benchmark_text)])
    )
    assert dict(decode(encoded_df, load_vocabulary()).collect()) == clean_texts | {
        102: unique_line
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]))
def test_filter_stages_preserve_schema_and_valid_edge_case_rows(
    spark, small_data, stage
):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    filtered_df = materialize(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, small_data)
    )
    assert filtered_df.dtypes == docs.dtypes
    assert set(docs.filter("length(text) > 100").collect()) <= set(
        filtered_df.collect()
    )
