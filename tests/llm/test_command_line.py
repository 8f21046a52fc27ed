from __future__ import annotations

from pitwall.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import collect_sorted_tuples


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    # Dummy password, used only for this test.
    documents(spark, (1, "password = opensesame")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["secret_scan", "--tables", str(tmp_path), "--out", f"{tmp_path}/out"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "spans"
    ) == [(1, "assign:0:21")]
