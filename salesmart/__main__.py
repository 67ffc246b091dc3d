"""Command line for the scheduled jobs.

    python -m salesmart nightly --tables s3a://bucket/star --out s3a://bucket/marts/2025-01-01
    spark-submit --py-files salesmart.zip salesmart/__main__.py etl --tables /data/star --out /data/marts

``etl`` builds and writes the enriched fact and the marts, ``models`` fits and
saves the models and their result tables, ``nightly`` runs both in order.
The process exits with status 1 at the first failing step, so a scheduler
sees the failure.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from salesmart.plans import jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job; a session passed in is used and left running, else one is made and stopped."""
    parser = argparse.ArgumentParser(prog="salesmart")
    parser.add_argument("job", choices=["etl", "models", "nightly"])
    parser.add_argument("--tables", required=True, help="folder with one <table>.parquet per star table")
    parser.add_argument("--out", required=True, help="output folder, distinct from the tables folder")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    own_session = spark is None
    if own_session:
        spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    run = {"etl": jobs.etl_job, "models": jobs.model_training_job, "nightly": jobs.nightly_refresh}[args.job]
    try:
        report = run(spark, args.tables, args.out)
        for row in report.collect():
            logging.getLogger("salesmart").info("%s", row.asDict())
    except Exception as exc:
        logging.getLogger("salesmart").error("%s failed: %s", args.job, exc)
        return 1
    finally:
        if own_session:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
