"""Default reference time and output directory for plans."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyward.sources.workspace import new_temp_path

# Plans take the current time as an argument and never read the system clock, so runs are reproducible.
NOW = datetime(2026, 6, 18, 18, 0)
TODAY = NOW.date()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_temp_path(spark, "output")
