"""The nightly load on a machine whose time zone isn't UTC."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from datetime import date
from pyspark.sql import functions as F
from payrisk.plans import etl
from payrisk.session import build_session
from payrisk.sources.tables import read_table

spark, folder, fact = build_session("local[2]", 2), sys.argv[1], sys.argv[2]
tables = [read_table(spark, folder, t) for t in ("transactions", "users", "merchants")]
days = [date(2025, 10, 2), date(2025, 10, 1)]
for day in days:
    etl.load_fact_days(spark, *tables, fact, day).collect()
spark.conf.set("spark.sql.session.timeZone", "UTC")
users, merchants = (t.select(k).distinct() for t, k in ((tables[1], "user_id"), (tables[2], "merchant_id")))
kept = tables[0].join(users, "user_id").join(merchants, "merchant_id")
for day in days:
    want = kept.where(F.to_date("created_at") == F.lit(day)).count()
    assert etl.read_fact(spark, fact, day).count() == want > 0, (day, want)
etl.load_fact_days(spark, tables[0], tables[1], tables[2].limit(0), fact, days[0]).collect()
assert etl.read_fact(spark, fact, days[0]).count() == 0
assert etl.read_fact(spark, fact, days[1]).count() > 0
"""


def test_neighbouring_days_and_an_emptied_day(sf0001, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", SCRIPT, sf0001, f"{scratch}/fact"], env=env, capture_output=True,
                         text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
