import os

import pyarrow as pa
import pytest

import corpus_pipeline
from gridcrest.llm.execution import ScratchSpace, running_totals
from gridcrest.session import session_settings, get_shared_folder
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus_df,
    generate_text,
    make_text_table,
    texts_by_id,
    write_data_dir,
)
from tests.test_lost_executors import lose_executor_data

FIELDS = {
    "text": pa.string(),
    "doc_id": pa.int64(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
}
FIELDS |= dict.fromkeys(CLASHING_COLUMNS, pa.string())
QUESTION = generate_text(50, 20, 20)


def run(spark, path, rows):
    documents = [
        (text, doc_id, None, None, *["extra"] * len(CLASHING_COLUMNS))
        for doc_id, text in rows
    ]
    data_dir = write_data_dir(
        path,
        documents=(documents, FIELDS),
        benchmark=make_text_table([(1, QUESTION)], "item_id"),
    )
    chunks_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ], chunks_df


def test_each_stage_removes_only_expected_documents_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    def store_with_executor_loss(scratch, df, original_store=ScratchSpace.store):
        stored_df = original_store(scratch, df)
        lose_executor_data(df.sparkSession)
        return stored_df

    monkeypatch.setattr(ScratchSpace, "store", store_with_executor_loss)
    footer = generate_text(51, 12)
    article = generate_text(52, 200, 200)
    rows = [
        (1, f"{generate_text(53, 80)}\n{footer}"),
        (2, f"{generate_text(54, 80)}\n{footer}"),
        (3, generate_text(55, 80).upper()),
        (4, f"{generate_text(53, 80)}\n{footer}"),
        (5, article),
        (6, f"{article} and more"),
        (7, f"{generate_text(56, 80)} {QUESTION}"),
        (8, f"{generate_text(57, 900)} {QUESTION}"),
        *EDGE_CASE_ROWS,
    ]
    stage_dfs, chunks_df = run(spark, tmp_path, rows)
    outputs = [collect_by_id(df) for df in stage_dfs]
    clean_ids = {1, 2, 5, 8, 902, 903, 904}
    assert [set(output) for output in outputs] == [
        clean_ids | {4, 6, 7},
        clean_ids | {6, 7},
        clean_ids | {7},
        clean_ids,
    ]
    assert all(df.columns == list(FIELDS) for df in stage_dfs)
    assert {row[name] for row in outputs[-1].values() for name in CLASHING_COLUMNS} == {
        "extra"
    }
    assert (outputs[-1][1].text, outputs[-1][2].text, outputs[-1][2].n_chars) == (
        rows[0][1],
        generate_text(54, 80),
        len(generate_text(54, 80)),
    )
    assert {row.doc_id for row in chunks_df.select("doc_id").collect()} == clean_ids


def test_empty_corpus_returns_no_rows_and_rerun_skips_completed_stages(spark, tmp_path):
    stage_dfs, chunks_df = run(spark, tmp_path, [])
    assert [df.count() for df in [*stage_dfs, chunks_df]] == [0] * 5
    files = sorted(tmp_path.rglob("*"))
    run(spark, tmp_path, [])
    assert sorted(tmp_path.rglob("*")) == files
    with pytest.raises(ValueError, match="other documents"):
        run(spark, tmp_path, [(1, "new")])


@pytest.mark.parametrize(
    "stage",
    [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES[1:-1]],
)
def test_downstream_stages_preserve_unfiltered_edge_case_rows(spark, tmp_path, stage):
    data_dir = write_data_dir(
        tmp_path, benchmark=make_text_table([(1, QUESTION)], "item_id")
    )
    docs_df = create_corpus_df(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.columns == docs_df.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(result_df).items()
    } == texts_by_id(EDGE_CASE_ROWS)


def test_running_totals_span_partitions_and_scratch_tables_are_deleted_on_error(spark):
    initial_entries = set(os.listdir(get_shared_folder(spark).removeprefix("file:")))
    numbers_df = spark.range(200)
    with pytest.raises(KeyError), ScratchSpace(spark, "test") as scratch:
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            totals = dict(
                running_totals(
                    numbers_df, ["id"], scratch, total=numbers_df.id
                ).collect()
            )
        raise KeyError
    assert totals == {n: n * (n + 1) // 2 for n in range(200)}
    assert (
        set(os.listdir(get_shared_folder(spark).removeprefix("file:")))
        <= initial_entries
    )
