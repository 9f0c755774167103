"""Command-line entry points for the batch jobs.

    python -m rillflow.cli word-count INPUT OUTPUT [--format text|parquet]
    python -m rillflow.cli screen-readings TABLES_DIR OUTPUT
    python -m rillflow.cli province-totals TABLES_DIR OUTPUT

``word-count`` reads a folder of text files (or a Parquet table with a ``value`` column) and
writes one ``(word,cnt)`` text file; ``screen-readings`` types the reading lines of
``TABLES_DIR`` and writes the normal and abnormal readings to ``OUTPUT/normal`` and
``OUTPUT/abnormal`` and the malformed lines to ``OUTPUT/rejects``; ``province-totals``
writes the daily province totals as Parquet. Outputs are replaced.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rillflow.plans import reports, temperature, words
from rillflow.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillflow")
    sub = parser.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--format", choices=["text", "parquet"], default="text")
    sr = sub.add_parser("screen-readings")
    sr.add_argument("tables_dir")
    sr.add_argument("output")
    pt = sub.add_parser("province-totals")
    pt.add_argument("tables_dir")
    pt.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rillflow-{args.job}").getOrCreate()
    if args.job == "word-count":
        words.word_count_job(spark, args.input, args.output, args.format)
    elif args.job == "screen-readings":
        lines = read_table(spark, args.tables_dir, temperature.READINGS)
        good, rejects = temperature.typed_readings(lines, on_error="reject")
        temperature.write_routes(good, args.output)
        rejects.write.mode("overwrite").parquet(f"{args.output}/rejects")
    else:
        totals = reports.daily_province_totals(spark, args.tables_dir)
        totals.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
