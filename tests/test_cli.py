"""The command line lists and runs queries on the active session."""

from __future__ import annotations

import os

from ledgerline.__main__ import available_queries, main
from tests.conftest import data_dir


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "kpi_daily" in names and "stream_ingest_deliveries" in names and "daily_refresh" in names
    assert set(names) == set(available_queries())


def test_query_prints_or_writes(spark, capsys, scratch_dir):
    assert main(["query", "negative_count", data_dir("sf0.001"), "--show", "1"]) == 0
    assert "negatives" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "kpi")
    assert main(["query", "kpi_daily", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["query", "no_such_query", data_dir("sf0.001")]) == 2
