"""The command-line entry point."""

from __future__ import annotations

import pytest

from routewise.__main__ import main
from routewise.plans import batch


def test_report_command(spark, tables, tmp_path):
    out = str(tmp_path / "route_counts")
    main(["report", "route_counts", "--tables", tables, "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in batch.route_counts(spark, tables).collect())


def test_unknown_report(spark, tables, tmp_path):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--tables", tables, "--out", str(tmp_path / "x")])
