"""Run one job and store its result as Parquet.

    python -m riverbed <job> <input-root> <output-path> [--master local[8]]

``<job>`` is a job name such as ``songplays_all`` or ``lakehouse_promotion``;
``python -m riverbed --list`` prints them all.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ["star", "reports", "approx", "lake", "keyed", "pipelines", "quality", "model",
                "research", "listeners"]


def jobs() -> dict:
    """Every ``<name>_job(spark, root)`` function of the plan modules, by name."""
    found = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"riverbed.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_job"):
                found[attr[:-4]] = getattr(mod, attr)
    return found


def run(job: str, root: str, output: str, spark=None) -> None:
    from riverbed.session import build_session
    spark = spark or build_session()
    table = jobs()[job](spark, root)
    table.write.parquet(output)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="riverbed", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?")
    p.add_argument("output", nargs="?")
    p.add_argument("--master")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(jobs())))
        return 0
    if a.job not in jobs():
        p.error(f"unknown job {a.job!r}; see --list")
    if not (a.root and a.output):
        p.error("an input root and an output path are required")
    from riverbed.session import build_session
    run(a.job, a.root, a.output, build_session(a.master))
    return 0


if __name__ == "__main__":
    sys.exit(main())
