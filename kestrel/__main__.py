"""Command line: run one job over a folder of tables and write its result.

    python -m kestrel list
    python -m kestrel run JOB DATA_DIR OUTPUT [--format parquet] [--checkpoint-dir DIR]

``JOB`` is a job name such as ``events.hourly_event_counts`` (module of
``kestrel.plans`` and function). The result is written to ``OUTPUT``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import kestrel.plans as plans
from kestrel.session import build_session


def _jobs() -> dict[str, object]:
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"kestrel.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    run.add_argument("--checkpoint-dir", default=None,
                     help="shared folder for checkpoints when the cluster does not name one")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session("kestrel-" + args.job)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    jobs[args.job](spark, args.data_dir).write.format(args.format).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()
