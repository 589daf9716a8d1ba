from farelane.llm import __main__ as command_line
from tests.compare import collect_sorted_rows
from tests.llm.made_up import create_documents_df


def test_operator_reads_and_writes_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    source_path = f"{tmp_path}/documents"
    output_path = f"{tmp_path}/kept"
    create_documents_df(spark, ["one text", "ONE  text", "another"]).write.parquet(
        source_path
    )
    command_line.main(
        [
            "near-copies",
            "--source",
            source_path,
            "--output",
            output_path,
            "--radius",
            "0",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "doc_id") == [
        (0,),
        (2,),
    ]
