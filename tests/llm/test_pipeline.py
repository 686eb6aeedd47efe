"""Test that each pipeline stage applies its filters and passes only the retained rows to the next stage."""

import corpus_pipeline
from cardlake.llm import recipe
from cardlake.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark):
    languages = ["north", "south"] * 30
    clean_rows = [
        (n, f"{generate_text(n, 40, lang)}\n{generate_text(n + 500, 40, lang)}", lang)
        for n, lang in enumerate(languages)
    ]
    original = generate_text(100, 3000)
    unique_text = generate_text(101, 30)
    duplicate_rows = [
        (100, original),
        (101, f"{original} more"),
        (102, clean_rows[0][1]),
        (103, f"{generate_text(2, 40)}\n{unique_text}", None),
    ]
    docs = add_conflicting_columns(
        documents(spark, clean_rows + duplicate_rows + EDGE_CASE_ROWS)
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    assert all(
        list(rows[0].asDict()) == corpus_pipeline.COLUMNS for rows in results[:-1]
    )

    identified, substring_deduped, doc_deduped, mixed, packed = (
        {row.doc_id for row in rows} for rows in results
    )
    assert identified - {905} == {*range(60), 100, 101, 102, 103, 906, 907, None}
    assert (
        identified - substring_deduped == {102}
        and (103, unique_text, "north", "web", len(unique_text)) in results[1]
    )
    assert substring_deduped - doc_deduped == {101} and len(results[2]) == len(
        doc_deduped
    )
    sampled_rows = (
        recipe.mix_corpus(spark.createDataFrame(results[2], DOCUMENTS_SCHEMA))
        .filter("sampled")
        .collect()
    )
    assert (
        packed == mixed == {row.doc_id for row in sampled_rows} and mixed < doc_deduped
    )


def test_downstream_stages_handle_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    downstream_stages = [stage for _, stage in corpus_pipeline.STAGES[1:]]
    substring_deduped, doc_deduped, mixed, packed = (
        stage(spark, docs, "unused").collect() for stage in downstream_stages
    )
    assert len(substring_deduped) == len(EDGE_CASE_ROWS) and set(mixed) <= set(
        substring_deduped
    )
    assert {row.doc_id for row in doc_deduped} == {901, 904, 905, 906, 907, None}
    assert {row.doc_id for row in packed if row.length == 1} == {901, 902, 903}


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
