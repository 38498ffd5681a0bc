from askhouse.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


def test_job_writes_parquet_output(spark, tmp_path):
    documents(spark, [(7, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["shards", str(tmp_path), f"{tmp_path}/result"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"), [(7, 8, 0, "rows", 0, 0, None)]
    )
