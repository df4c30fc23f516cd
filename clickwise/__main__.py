"""Command line for the default job: train the click model, score impressions, or both.

    python -m clickwise --data-dir DIR [--train] [--score] [--sample-fraction F] [--hash-bins B]

    python -m clickwise --train-csv GLOB --score-csv GLOB [--out DIR] ...

The second form starts from header CSV files, gzip or plain, and stages them first;
one of its options alone trains or scores. With neither ``--train`` nor ``--score`` both run. Training saves the model
and metrics; scoring alone loads the saved model. Outputs go under the
session workspace (``spark.checkpoint.dir``/clickwise-workspace) unless
``--out`` names a folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickwise.plans import jobs
from clickwise.plans.model import DEFAULT_SETTINGS
from clickwise.session import table_path, workspace
from clickwise.sources.impressions import read_impressions, read_unscored


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="clickwise", description=__doc__.splitlines()[0])
    p.add_argument("--data-dir", help="folder with ad_impressions.parquet and unscored_impressions.parquet")
    p.add_argument("--train-csv", help="header CSV files of labelled impressions")
    p.add_argument("--score-csv", help="header CSV files of impressions to score")
    p.add_argument("--train", action="store_true")
    p.add_argument("--score", action="store_true")
    p.add_argument("--sample-fraction", type=float, default=DEFAULT_SETTINGS.sample_fraction)
    p.add_argument("--hash-bins", type=int, default=DEFAULT_SETTINGS.hash_bins)
    p.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    p.add_argument("--out", default=None, help="output folder (default: the session workspace)")
    p.add_argument("--no-line-breaks", action="store_true", help="CSV values hold no line breaks: read large plain files in parallel")
    args = p.parse_args(argv)
    from_csv = bool(args.train_csv or args.score_csv)
    if from_csv == bool(args.data_dir):
        p.error("name either --data-dir or CSV files")
    do_train, do_score = (args.train, args.score) if (args.train or args.score) else (True, True)

    spark = SparkSession.builder.appName("clickwise").getOrCreate()
    out = args.out or workspace(spark)
    settings = DEFAULT_SETTINGS.with_values(
        sample_fraction=args.sample_fraction, hash_bins=args.hash_bins, seed=args.seed
    )
    predictions = jobs.train_and_score_csv(
        spark, args.train_csv, args.score_csv, out, settings, line_breaks=not args.no_line_breaks
    ) if from_csv else jobs.train_and_score(
        read_impressions(spark, table_path(args.data_dir, "ad_impressions")) if do_train else None,
        read_unscored(spark, table_path(args.data_dir, "unscored_impressions")) if do_score else None,
        model_path=f"{out}/model",
        metrics_path=f"{out}/metrics",
        predictions_base=f"{out}/predictions",
        do_train=do_train,
        do_score=do_score,
        settings=settings,
    )
    if predictions is not None:
        print(f"scored {predictions.count()} impressions; outputs under {out}")
    else:
        print(f"model and metrics written under {out}")


if __name__ == "__main__":
    main()
