"""The command line lists the jobs and stores a job's result as Parquet."""

from __future__ import annotations

import tempfile

from cartflow.__main__ import main
from cartflow.jobs import JOBS
from conftest import data_dir


def test_list_names_every_job(capsys):
    main(["--list"])
    printed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert printed == set(JOBS)


def test_run_stores_parquet(spark):
    out = tempfile.mkdtemp(prefix="cartflow-cli-") + "/orders_by_dow"
    main(["orders_by_dow", data_dir("sf0.001"), out])
    rows = spark.read.parquet(out).collect()
    assert sum(r.n for r in rows) == JOBS["typed_orders"](spark, data_dir("sf0.001")).count()
