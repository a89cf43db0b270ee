"""Run one job from the command line and write its result as Parquet.

    python -m quillspark <job> <data_dir> <out_dir>
    python -m quillspark --list

``<job>`` is any function of the modules in ``quillspark.plans`` that takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import inspect

from quillspark.plans import catalogue, model_care, phrases, regression, reviews
from quillspark.session import default_session

MODULES = (reviews, phrases, catalogue, regression, model_care)


def jobs() -> dict:
    """Public functions of the plan modules taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = str(sig.return_annotation)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns.endswith("DataFrame"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="quillspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in table or not args.data_dir or not args.out_dir:
        parser.error("give a job name from --list, a data folder and an output folder")
    spark = default_session(f"quillspark-{args.job}")
    table[args.job](spark, args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
