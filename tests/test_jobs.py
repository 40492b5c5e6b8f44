"""End-to-end job tests on sample data, edge cases with skew handling forced, and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tailrace.__main__ import main
from tailrace.jobs import discover_jobs, get_expected_sql
from tests.expectations import PROPERTY_CHECKS, Tables

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, skewed):
    """Yield the dataset's DuckDB tables and a future for each selected job.

    Jobs run concurrently because small jobs spend most of their time waiting.
    """
    if request.param == "sample":
        data_dir = request.getfixturevalue("data_root") / "sf0.001"
    else:
        data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = skewed if request.param == "awkward" else spark

    def run_job(name: str):
        result_df = JOBS[name](session, str(data_dir))
        return result_df.columns, result_df.collect()

    cases = (getattr(item, "callspec", None) for item in request.session.items)
    job_names = [
        case.params["name"]
        for case in cases
        if case and case.params.get("outcomes") == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield Tables(data_dir), {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "approx_delay_quantiles",
        "approx_distinct_keys",
        "approx_hot_keys",
        "balance_keys",
        "detect_load_anomalies",
        "forecast_partition_load",
        "repartition_by_key",
        "sample_keys",
    ],
)
def test_estimates_stay_valid_when_data_exceeds_sketch_capacity(spark, data_root, name):
    data_dir = data_root / "sf0.1"
    PROPERTY_CHECKS[name](JOBS[name](spark, str(data_dir)).collect(), Tables(data_dir))


def test_cli_writes_job_output(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    main(["scan_metadata", str(data_dir), "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    Tables(data_dir).assert_gives(
        get_expected_sql("scan_metadata"), output_df.columns, output_df.collect()
    )
