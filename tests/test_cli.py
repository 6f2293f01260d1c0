import pytest

from tickpulse.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) >= 50
    assert all(line.split(": ", 1)[1] for line in lines)


def test_runs_a_job_into_a_new_folder(spark, data_root, scratch):
    out = f"{scratch}/top"
    main(["top_symbols", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() == 10


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "x", "y"])
