"""The command-line job: train and score, then score alone from the saved model."""

import glob
import os

from clickwise.__main__ import main
from clickwise.sources.impressions import write_impressions_csv


def test_train_then_score_only(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "out")
    main(["--data-dir", sf0001, "--out", out, "--hash-bins", "4096"])
    assert "scored" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(out, "model"))
    assert os.path.isdir(os.path.join(out, "metrics"))
    main(["--data-dir", sf0001, "--out", out, "--score"])
    folders = sorted(glob.glob(os.path.join(out, "predictions", "*")))
    assert folders
    parts = glob.glob(os.path.join(folders[-1], "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as f:
        assert f.readline().strip() == "id,click"
        assert sum(1 for _ in f) == spark.read.parquet(f"{sf0001}/unscored_impressions.parquet").count()


def test_from_gzip_csv(spark, sf0001, tmp_path, capsys):
    waiting = spark.read.parquet(f"{sf0001}/unscored_impressions.parquet")
    write_impressions_csv(spark.read.parquet(f"{sf0001}/ad_impressions.parquet"), str(tmp_path / "labelled"))
    write_impressions_csv(waiting, str(tmp_path / "waiting"))
    out = str(tmp_path / "out")
    main(["--train-csv", str(tmp_path / "labelled"), "--out", out, "--hash-bins", "4096"])
    main(["--score-csv", str(tmp_path / "waiting"), "--out", out])
    assert f"scored {waiting.count()} impressions" in capsys.readouterr().out
