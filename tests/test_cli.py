import os

from telemetra.__main__ import main, named_jobs
from telemetra.session import new_run_dir


def test_every_named_job_is_listed():
    jobs = named_jobs()
    assert {"json_to_points", "points_ingest", "stream_bounds", "flatten_reports", "jdbc_append"} <= set(jobs)
    assert len(jobs) >= 75


def test_cli_writes_a_job_result(spark, data_dir):
    out = os.path.join(new_run_dir(spark, "test-cli"), "bounds")
    main(["stream_bounds", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
