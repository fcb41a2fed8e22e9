"""The command line lists every job and runs one to a folder."""

from __future__ import annotations

import os

from tickflow.__main__ import main
from tickflow.jobs import catalogue


def test_catalogue_names_resolve():
    jobs = catalogue()
    assert len(jobs) >= 70 and all(callable(j) for j in jobs.values())
    assert jobs["decode_wrapped_envelopes"].__module__.endswith("streaming.preview")


def test_list_and_run(spark, small_dir, workdir, capsys):
    assert main(["list"]) == 0
    assert "bars_1m" in capsys.readouterr().out
    out = os.path.join(workdir, "bars")
    assert main(["run", "bars_daily", "--data-dir", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "nope", "--data-dir", small_dir, "--output", out]) == 2
