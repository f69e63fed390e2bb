"""Command line: run the sensor job with spark-submit or ``python -m aeriform``.

    spark-submit --py-files aeriform.zip aeriform/__main__.py run \
        --devices CAT --landing ROOT --output OUT [--complete-only] [--partitioned]
    python -m aeriform refresh --devices CAT --landing ROOT --output OUT

``run`` builds bronze, silver and gold from everything in the landing zone;
``refresh`` loads only files that landed since the last refresh (progress is
kept below OUT) and then rebuilds silver and gold from all bronze.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aeriform", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--devices", required=True, help="catalogue CSV file(s) or folder")
        p.add_argument("--landing", required=True, help="landing zone root holding received=YYYY-MM-DD/")
        p.add_argument("--output", required=True, help="root of the bronze, silver and gold layers")
        p.add_argument("--show", type=int, default=0, help="print this many gold rows at the end")
        p.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
        p.add_argument("--complete-only", action="store_true", help="drop readings lacking a field")
        p.add_argument("--partitioned", action="store_true", help="lay silver and gold out by area and month")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"aeriform-{args.command}")
    spark = builder.config("spark.ui.enabled", str(bool(args.ui)).lower()).getOrCreate()
    options = {"complete_only": args.complete_only, "partition_by": ("area", "month") if args.partitioned else ()}
    if args.command == "run":
        from aeriform.plans.layers import run_pipeline

        gold = run_pipeline(spark, args.devices, args.landing, args.output, **options)
    else:
        from aeriform.streaming import refresh_layers

        gold = refresh_layers(spark, args.landing, args.devices, args.output, **options)
    if args.show:
        gold.orderBy("area", "month").show(args.show, truncate=False)


if __name__ == "__main__":
    main()
