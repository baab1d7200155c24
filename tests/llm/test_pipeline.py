import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_decontamination import make_question
from tests.llm.test_toxicity import labelled
from tests.support import column


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [labelled(doc_id) for doc_id in range(300)]
    texts = {doc_id: text for doc_id, text, _ in rows}
    texts[300] = corpus.generate_text("long", 5000)
    clean_ids = {doc_id for doc_id, _, is_toxic in rows if not is_toxic} | {300}
    texts |= {
        301: texts[1],
        302: f"{texts[300]} more",
        303: f"ba {make_question('Ida', first='7')} de",
    }
    input_dir = corpus.write_folder(
        tmp_path,
        documents=[
            (doc_id, f"Home\n{text}", "en", "site", 0) for doc_id, text in texts.items()
        ],
        labels=[row[::2] for row in rows],
        benchmark=[(1, make_question())],
    )

    result = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{input_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    extra_ids_by_stage = [{301, 302, 303}, {301, 302, 303}, {303}, set(), set()]
    assert [sorted(column(df, "doc_id")) for df in stage_dfs] == [
        sorted(clean_ids | ids) for ids in extra_ids_by_stage
    ]
    assert all(df.columns == corpus.DOCUMENTS.names for df in stage_dfs[:-1])
    for row in result:
        assert (row.text, row.n_chars) == (texts[row.doc_id], len(texts[row.doc_id]))
        assert row.round_trips and row.n_tokens == len(row.token_ids) > 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, awkward_docs, data_dir, name, stage
):
    result_df = stage(spark, awkward_docs, data_dir)
    added_columns = (
        ["token_ids", "n_tokens", "round_trips"] if name == "bpe_encoding" else []
    )
    assert result_df.columns == awkward_docs.columns + added_columns
    rows = result_df.collect()
    assert len(rows) == len(corpus.edge_case_rows()) - 5 * (name == "near_dedup")
    assert all(
        row[col_name] == col_name
        for row in rows
        for col_name in corpus.CONFLICTING_COLUMN_NAMES
    )


def test_empty_input_returns_empty_result(spark, no_rows_dir):
    result_df = corpus_pipeline.run(spark, no_rows_dir)
    assert result_df.isEmpty() and "token_ids" in result_df.columns
