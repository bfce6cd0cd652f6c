from tillhouse.llm.__main__ import main
from tillhouse.llm.tables import PAGES


def test_cli_writes_query_result_to_target(spark, tmp_path):
    spark.createDataFrame([(1, "/", "<p>Hello")], PAGES.ddl).coalesce(1).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    main(["page_texts", str(tmp_path), f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").collect() == [(1, "/", "Hello", 5)]
