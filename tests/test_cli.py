from tidewater.__main__ import main
from tidewater.plans.catalog import JOBS


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(JOBS)
    assert all(line.split()[0] in JOBS for line in out)


def test_run_writes_to_a_new_folder(spark, small_dir, tmp_path):
    target = str(tmp_path / "result")
    assert main(["run", "hero_counts_by_id", small_dir, "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
