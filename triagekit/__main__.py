"""Run a named report over a folder of tables from the command line.

    python -m triagekit REPORT TABLES_DIR [--out PATH] [--format parquet|csv|json] [--show N]

Without ``--out`` the first rows are printed.  Reports are the functions of
``triagekit.plans`` modules that take a session and a folder of tables.  A gate
that rejects a model ends the command with an error, after its report.
"""

from __future__ import annotations

import argparse
import sys

from triagekit.plans import corpus_reports, evaluation_reports, model_reports, stream_reports

GATES = ("quality_gate", "gate_saved_report", "gated_retrain")
MODULES = (corpus_reports, evaluation_reports, model_reports, stream_reports)


def find_report(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m triagekit", description=__doc__.splitlines()[0])
    parser.add_argument("report")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    from triagekit.session import build_session

    spark = build_session(app_name=f"triagekit-{args.report}", master=args.master)
    result = find_report(args.report)(spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)
    if args.report in GATES and result.where("status = 'rejected'").count():
        print(f"{args.report}: a model was rejected", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
