"""Command line for the daily jobs: ``python -m tabml.cli`` or the file itself with spark-submit.

    python -m tabml.cli features INPUT_CSV TRAIN TEST [--transform PATH]
    python -m tabml.cli train TRAIN TEST [--workspace DIR]
    python -m tabml.cli ingest LANDING ROWS QUARANTINE
    python -m tabml.cli drift DATA_DIR [--workspace DIR]
    python -m tabml.cli drift-tables BASELINE CURRENT [--workspace DIR]
    python -m tabml.cli gate DATA_DIR [--threshold 0.2]

On a cluster: ``spark-submit --py-files tabml.zip tabml/cli.py COMMAND ...``.
The session comes from the submitted configuration; the jobs never create
a second one or change its settings.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tabml")
    sub = p.add_subparsers(dest="command", required=True)
    f = sub.add_parser("features", help="clean, split and encode one extract CSV")
    f.add_argument("input")
    f.add_argument("train")
    f.add_argument("test")
    f.add_argument("--transform", help="where to store the fitted transform")
    t = sub.add_parser("train", help="fit, evaluate, log and register the churn model")
    t.add_argument("train")
    t.add_argument("test")
    t.add_argument("--workspace", help="folder for registry, run log and models "
                                      "(default: a new folder under spark.checkpoint.dir)")
    i = sub.add_parser("ingest", help="parse landed upload files into rows and quarantine")
    i.add_argument("landing")
    i.add_argument("rows")
    i.add_argument("quarantine")
    d = sub.add_parser("drift", help="largest per-slot PSI, latest extract against the earliest")
    d.add_argument("data_dir")
    d.add_argument("--workspace", help="folder for the report and run log "
                                      "(default: a new folder under spark.checkpoint.dir)")
    b = sub.add_parser("drift-tables", help="largest per-slot PSI between two stored feature tables")
    b.add_argument("baseline")
    b.add_argument("current")
    b.add_argument("--workspace", help="folder for the report and run log "
                                      "(default: a new folder under spark.checkpoint.dir)")
    g = sub.add_parser("gate", help="drift check, then the training workflow only above the threshold")
    g.add_argument("data_dir")
    g.add_argument("--threshold", type=float, default=0.2)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"tabml-{args.command}").getOrCreate()
    from tabml.plans import jobs
    if args.command == "features":
        ft = jobs.feature_job(spark, args.input, args.train, args.test, args.transform)
        print(json.dumps({"width": ft.encoder.width, "labels": ft.labels}))
    elif args.command == "train":
        import uuid
        ws = (jobs.Workspace(args.workspace, uuid.uuid4().hex) if args.workspace
              else jobs.Workspace.create(spark))
        summary = jobs.training_job(spark, args.train, args.test, ws)
        print(json.dumps(summary, default=str))
    elif args.command in ("drift", "drift-tables"):
        import uuid
        ws = (jobs.Workspace(args.workspace, uuid.uuid4().hex) if args.workspace
              else jobs.Workspace.create(spark))
        result = (jobs.drift_check(spark, args.data_dir, ws) if args.command == "drift"
                  else jobs.feature_table_drift(spark, args.baseline, args.current, ws))
        print(json.dumps(result, default=str))
    elif args.command == "gate":
        row = jobs.drift_gated_retrain(spark, args.data_dir, args.threshold).first()
        print(json.dumps(row.asDict(), default=str))
    else:
        from tabml.sources.uploads import ingest_uploads
        ingest_uploads(spark, args.landing, args.rows, args.quarantine)
    return 0


if __name__ == "__main__":
    sys.exit(main())
