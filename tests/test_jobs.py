"""End-to-end jobs: documents, nightly marts, training, the model registry and prediction."""

import os
import threading

from pyspark.sql import functions as F
from payrisk.operators.encoding import CardFeatureModel
from payrisk.plans import marts as mart_jobs
from payrisk.sources import documents
from payrisk.sources.sinks import TEXT_OPTIONS
from payrisk.sources.tables import read_table


def test_documents_round_trip_through_json(spark, sf0001, scratch):
    disputes = read_table(spark, sf0001, "disputes")
    disputes.write.options(**TEXT_OPTIONS).json(scratch + "/disputes")
    back = documents.read_documents(spark, scratch + "/disputes", disputes.schema, TEXT_OPTIONS)
    flat = documents.flatten_disputes(back)
    orig = documents.flatten_disputes(disputes)
    assert flat.exceptAll(orig).count() == 0 and orig.exceptAll(flat).count() == 0
    n = disputes.select(F.greatest(F.lit(1), F.coalesce(F.size("evidence"), F.lit(0))).alias("n")).agg(F.sum("n"))
    assert flat.count() == n.first()[0]


def test_nightly_marts_write_and_compact(spark, sf0001, scratch):
    out = mart_jobs.nightly_marts(spark, sf0001, mart_root=scratch + "/marts").collect()
    sizes = {r.table_name: r.row_count for r in out}
    assert sizes["daily_stats"] == mart_jobs.daily_stats(spark, sf0001).count()
    again = mart_jobs.nightly_marts(spark, sf0001, mart_root=scratch + "/marts2").collect()
    assert {r.table_name: r.row_count for r in again} == sizes
