from random import Random

import pytest

import corpus_pipeline
from askhouse.storage.scratch import materialize
from tests.llm.corpus import prose, with_clashing_columns
from tests.llm.test_toxicity import make_synthetic_text
from tests.support import assert_rows_equal, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(
        docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
    ) -> str:
        tables = {
            "documents": with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, docs)),
            "labels": make_df(spark, "doc_id long, toxic int", labels),
            "benchmark": make_df(spark, "item_id long, text string", benchmark_items),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_removes_only_expected_documents(spark, write_tables):
    rng = Random(1)
    toxic_ids = set(range(0, 200, 5))
    benchmark_text = prose(rng, 20)
    texts = {
        id_: f"Menu\n{make_synthetic_text(rng, 80, 2 * (id_ in toxic_ids))}"
        for id_ in range(200)
    }
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        202: f"{prose(rng, 9)} {benchmark_text}",
    }
    texts |= {203: None, 204: "", None: make_synthetic_text(rng, 100_000, 0)}
    rows = [(id_, text, None, "a", None) for id_, text in texts.items()]
    labels = [(id_, int(id_ in toxic_ids)) for id_ in range(150)]
    input_dir = write_tables([*rows, rows[3]], labels, [(1, benchmark_text)])

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    remaining_ids = set(texts)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filters, [toxic_ids, set(), {200, 201}, {202}], strict=True
    ):
        result, remaining_ids = (
            materialize(stage(spark, docs, input_dir)),
            remaining_ids - removed_ids,
        )
        assert result.schema == docs.schema
        assert {row.doc_id for row in result.collect()} == remaining_ids
        docs = result
    assert docs.count() == len(remaining_ids)
    assert docs.filter("text LIKE 'Menu%' OR NOT n_chars <=> length(text)").isEmpty()
    assert_rows_equal(
        pack(spark, docs, input_dir).filter("start = 0").select("doc_id"),
        zip(remaining_ids),
    )


def test_empty_input(spark, write_tables):
    assert_rows_equal(corpus_pipeline.run(spark, write_tables([], [], [])), [])
