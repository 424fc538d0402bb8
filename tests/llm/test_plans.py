"""Tests that corpus query plans have no cross joins and that queries built from SQL functions run no Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tidewatch.llm.__main__ import QUERIES, main


@pytest.mark.parametrize("name", [query.__name__ for query in QUERIES])
def test_cli_query_plans_avoid_cross_joins_and_unexpected_udfs(
    spark, stored_data, tmp_path, monkeypatch, capsys, name
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    main(
        [
            name,
            "--data",
            str(stored_data / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    plans = capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count()
    assert not re.findall("Cartesian|NestedLoop|BatchEvalPython", plans)
    assert bool(re.findall("Python|Pandas|Arrow|ExistingRDD", plans)) == (
        name not in ("personal_data", "source_mix")
    )
