"""Times do not depend on time zones, and percentages are rounded once."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.parse import run_time, seconds_between
from ledgerloom.operators.profile import null_percentage


def test_run_time_and_durations_in_another_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = lambda text: F.lit(text).cast("timestamp_ntz")
        row = spark.range(1).select(
            run_time(datetime(2025, 1, 2, 2, 0)).cast("string"), seconds_between(at("2025-03-09 01:00:00"), at("2025-03-09 05:00:00"))
        ).first()
        assert tuple(row) == ("2025-01-02 02:00:00", 4 * 3600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_percentages_round_half_even_once(spark):
    rows = spark.createDataFrame([(26711, 216371), (1, 800), (3, 800), (0, 0), (5, 5)], "n long, rows long")
    got = [r[0] for r in rows.select(null_percentage(F.col("n"), F.col("rows"))).collect()]
    assert got == [Decimal("12.35"), Decimal("0.12"), Decimal("0.38"), Decimal("0.00"), Decimal("100.00")]
