import os

from quarry.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    listed = jobs()
    assert {"top_rated_business_details", "load_reviews", "risk_scoring_run", "word_count_stream"} <= set(listed)
    assert main(["--list"]) == 0
    assert "top_zip_codes:" in capsys.readouterr().out


def test_a_job_runs_and_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "zips")
    assert main(["top_zip_codes", sf0001, out, "--param", "k=3"]) == 0
    assert spark.read.parquet(out).count() == 3
