import pytest

import corpus_pipeline
from skyledger.llm.queries import read_table
from skyledger.sources.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_documents


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_each_stage_removes_its_injected_documents(spark, folder):
    sample_df = read_table(spark, folder, "documents")
    clean_df = sample_df.join(read_table(spark, folder, "labels"), "doc_id")
    clean_df = clean_df.filter(
        "toxic = 0 AND quality = 1 AND lang = 'en' AND n_chars > 3000"
    )
    a, b, c = (
        " ".join(row.text.split()[::-1]) for row in clean_df.orderBy("doc_id").take(3)
    )
    benchmark_text = read_table(spark, folder, "benchmark").first().text
    # The abusive text is synthetic test data.
    texts = [
        f"{a} You stupid idiot, pathetic loser.",
        b,
        f"{b} x",
        f"{c} {benchmark_text}",
    ]
    injected_df = documents(
        spark, [*enumerate(texts, -4), *make_edge_case_documents(-99)]
    )
    docs_df = sample_df.unionByName(injected_df, allowMissingColumns=True)

    input_columns = docs_df.columns
    remaining_ids = {}
    row_counts = [docs_df.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        remaining_ids[name] = {
            row.doc_id for row in docs_df.filter("doc_id BETWEEN -4 AND -1").collect()
        }
        row_counts.append(docs_df.count())
    assert remaining_ids["toxicity"] == {-3, -2, -1}
    assert remaining_ids["near_duplicates"] == {-3, -1}
    assert remaining_ids["decontamination"] == {-3}
    assert (
        row_counts[0]
        > row_counts[1]
        > row_counts[2]
        > row_counts[3]
        > row_counts[4]
        == row_counts[5]
        > row_counts[0] / 4
    )
    assert docs_df.columns == [*input_columns, "shard_id"]
    assert docs_df.select("doc_id", "text").distinct().count() == row_counts[5]


def test_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-1] == "shard_id"
