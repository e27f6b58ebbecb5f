"""Run one query from the command line.

    python -m precinct build_warehouse /data/incidents
    python -m precinct incidents_by_year_category /data/incidents --show 50
    python -m precinct upsert_incident_updates /data/incidents --output /data/out/staging

Without ``--output`` the result is shown; with it, the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from precinct import jobs
from precinct.plans.warehouse import ALL_LAYERS


def available() -> list[str]:
    hidden = {"raw_incidents", "staged", "star_for", "warehouse"}
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in hidden)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m precinct", description="Run one incident-warehouse query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("data_dir", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--run-id", help="resume the build or stream that was started under this name")
    parser.add_argument("--layers", nargs="+", choices=ALL_LAYERS, help="layers that build_warehouse builds")
    args = parser.parse_args()
    chosen = {k: v for k, v in (("run_id", args.run_id), ("layers", args.layers)) if v}
    query = getattr(jobs, args.query)
    if unknown := chosen.keys() - inspect.signature(query).parameters.keys():
        parser.error(f"{args.query} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"precinct {args.query}").getOrCreate()
    result = query(spark, args.data_dir, **chosen)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
