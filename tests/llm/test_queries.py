"""Tests for the full-table queries and the corpus pipeline on the shared tables."""

import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from basketweave.llm import queries
from basketweave.llm.chat_layouts import with_json_record, collect_turns
from basketweave.llm.quality import assess_quality
from basketweave.sources.tables import create_literal_df, read_table
from basketweave.staging import written
from tests.helpers import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    untouched,
    add_conflicting_columns,
)
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup as brute_bytes

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
LABEL_SCHEMA = "doc_id LONG, quality INT"


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "deduplicated_lines", "repeated_passage_digests"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    assert (
        assert_matches_sql(result_df, data_dir, getattr(queries, f"{name.upper()}_SQL"))
        > 0
    )


def test_repeated_byte_digests_match_brute_force(spark, data_dir):
    texts = dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (size, spans, deduped) in zip(
            texts, brute_bytes(texts.values(), 200), strict=True
        )
    ]
    assert (
        collect_sorted_rows(queries.repeated_byte_digests(spark, data_dir)) == expected
    )


def test_chat_digests_match_input_digests(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT conv_id, n, sha256(turns), length(trained), sha256(trained) FROM (
          SELECT conv_id, count(*) AS n,
                 string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn) AS turns,
                 string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn) AS trained
          FROM conversations GROUP BY conv_id) ORDER BY conv_id""")
    records_df = with_json_record(
        collect_turns(read_table(spark, data_dir, "conversations"))
    )
    assert (
        collect_sorted_rows(queries.chat_digests(records_df).drop("formatted_chars"))
        == expected.fetchall()
    )


def test_language_prediction_accuracy_on_holdout_set(spark, data_dir):
    ground_truth = collect_by_id(read_table(spark, data_dir, "documents"))
    predictions = collect_by_id(queries.predicted_languages(spark, data_dir))
    holdout_ids = [i for i in ground_truth if zlib.crc32(str(i).encode()) % 3 == 1]
    assert {i for i, row in predictions.items() if row["held_out"]} == set(holdout_ids)
    assert sum(
        predictions[i]["lang_pred"] == ground_truth[i]["lang"] for i in holdout_ids
    ) > 0.98 * len(holdout_ids)


def test_quality_rules_generalize_to_holdout_set(spark, large_data_dir):
    docs_df, labels_df = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    verdicts_df = assess_quality(docs_df, labels_df.where("doc_id % 5 != 0")).verdicts
    holdout_df = verdicts_df.where("doc_id % 5 = 0 AND NOT base_failed").join(
        labels_df, "doc_id"
    )
    counts = Counter(collect_sorted_rows(holdout_df, "quality", "kept"))
    assert (
        counts[1, False] < 0.01 * counts[1, True]
        and counts[0, True] < 0.1 * counts[0, False]
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    def generate_text(seed, n_lines=1):
        return "\n".join(
            " ".join(generate_words(1000 * seed + line, 70)) for line in range(n_lines)
        )

    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        10: generate_text(1, 3),
        11: generate_text(1, 3),
        12: generate_text(1, 4),
    }
    texts |= {
        13: generate_text(2),
        14: generate_text(2).upper(),
        15: generate_text(3, 300),
        None: generate_text(4),
    }
    rows = [(i, text, None, None, len(text or "")) for i, text in texts.items()]
    docs_df = add_conflicting_columns(
        create_literal_df(spark, [*rows, rows[6]], DOCUMENT_SCHEMA)
    )
    create_literal_df(spark, [], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    results, columns = [], docs_df.columns
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = written(apply_stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.collect())
    filtered, line_deduped, near_deduped, mixed, tokenized = (
        Counter(r.doc_id for r in rows) for rows in results
    )
    assert filtered == Counter([10, 10, 11, 12, 13, 14, 15, None])
    assert filtered - line_deduped == Counter([11])
    shortened = [(row.text, row.n_chars) for row in results[1] if row.doc_id == 12]
    assert shortened == [(generate_text(1, 4).split("\n")[3], 70 * 6 - 1)]
    assert near_deduped == Counter([10, 12, 13, 15, None])
    assert near_deduped < mixed <= near_deduped + near_deduped and tokenized == mixed
    assert all(
        row.round_trip and untouched(row, replaced=["token_ids"]) for row in results[-1]
    )


def test_pipeline_on_empty_tables(spark, tmp_path):
    for name, schema in [("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)]:
        create_literal_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
