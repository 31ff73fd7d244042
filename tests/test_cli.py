"""The command line lists every job with a description and runs one."""

from paylens import __main__ as cli


def test_every_job_is_listed_with_a_description(capsys):
    table = cli.available()
    assert {"level_band_distribution", "salary_report", "archive_to_report", "title_variant_clusters"} <= set(table)
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(table)
    assert all(line.split(": ", 1)[1].strip() for line in lines)


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["run", "experience_level_counts", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
