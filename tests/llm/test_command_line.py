from foldersift.llm.__main__ import QUERIES, main


def test_cli_registers_all_queries_and_writes_output(spark, data_root, tmp_path):
    assert len(QUERIES) == 15
    main(["secrets_report", str(data_root / "sf0.001"), str(tmp_path / "secrets")])
    docs_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert spark.read.parquet(str(tmp_path / "secrets")).count() == docs_df.count()
