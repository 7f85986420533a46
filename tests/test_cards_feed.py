"""Card features, feed decoding and validation, text descriptors and card-store loads."""

import datetime as dt
import json
import re

import pandas as pd
from pyspark.sql import functions as F

from payrisk.operators import cards, monitoring
from payrisk.plans import cards as card_jobs
from payrisk.sources.tables import read_table


def test_haversine_and_card_number_goldens(spark):
    df = spark.createDataFrame(
        [("x", "1234567890123456", 40.7128, -74.0060, 34.0522, -118.2437),
         ("y", None, 39.7817, -89.6501, 39.7817, -89.6501),
         ("z", "12a4567", None, 1.0, 2.0, 3.0)],
        "trans_num string, cc_num string, lat double, long double, merch_lat double, merch_long double")
    d = {r.trans_num: r.distance_km for r in cards.haversine_distance(df).collect()}
    assert round(d["x"], 2) == 3935.75 and d["y"] == 0.0 and d["z"] is None
    f = {r.trans_num: (r.ccn_len, r.bin) for r in cards.card_features(df).collect()}
    assert f == {"x": (16, 123456), "y": (None, None), "z": (7, None)}


def test_strict_dates_and_ages(spark):
    df = spark.createDataFrame([("a", "1980-01-15", "2025-10-31 23:59:59"), ("b", "1985-13-40", "2025-10-31 24:00:00"),
                                ("c", None, ""), ("d", "1990-5-20", "2025-09-01 00:00:00")],
                               "trans_num string, dob string, trans_date_trans_time string")
    ages = {r.trans_num: (r.age, r.age_by_year) for r in cards.customer_age(df, dt.date(2025, 11, 1)).collect()}
    assert ages["a"] == ((dt.date(2025, 11, 1) - dt.date(1980, 1, 15)).days // 365, 45)
    assert ages["b"] == (None, None) and ages["c"] == (None, None) and ages["d"] == (None, None)
    tf = {r.trans_num: r for r in cards.time_features(df).collect()}
    assert (tf["a"].trans_hour, tf["a"].weekday, tf["a"].day_name, tf["a"].month_name) == (23, 4, "Friday", "October")
    assert tf["b"].trans_hour is None and tf["c"].day_name is None
    assert tf["d"].weekday == 0


def _payload(obj) -> str:
    # Made-up feed messages for the test: JSON text wrapped in a JSON string.
    return json.dumps(json.dumps(obj))


FIELDS = [n for n, _ in __import__("payrisk.schemas", fromlist=["x"]).CARD_REQUEST_FIELDS]


def _record(**over):
    rec = {"cc_num": "4000123412341234", "merchant": " \t Shop \n", "category": "grocery_store", "amt": 12.5,
           "first": "Ann", "last": "Lee", "gender": "F", "street": "1 Road", "city": "Town", "state": "NV",
           "zip": 12345, "lat": 40.0, "long": -80.0, "city_pop": 1000, "job": "clerk", "dob": "1980-01-01",
           "trans_num": "abc", "merch_lat": 40.5, "merch_long": -80.5, "is_fraud": 0, "current_time": 1756712475003}
    rec.update(over)
    return rec


def _py_words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


def _null_safe(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def test_text_descriptors_against_python(spark, any_folder):
    conv = read_table(spark, any_folder, "conversations")
    pos, neg, ref = ["good", "great", "thanks"], ["bad", "error"], ["sorry", "cannot", "i am unable"]
    got = [(r.conv_id, r.turn, r.length, r.words, r.sentiment, r.refusal)
           for r in monitoring.text_descriptors(conv, pos, neg, ref).collect()]
    expected = []
    for r in conv.filter(F.col("role") == "assistant").collect():
        if r.text is None:
            expected.append((r.conv_id, r.turn, None, None, None, None))
            continue
        words = _py_words(r.text)
        joined = " " + " ".join(words) + " "
        expected.append((r.conv_id, r.turn, len(r.text), len(words),
                         sum(w in pos for w in words) - sum(w in neg for w in words),
                         any(f" {p} " in joined for p in ref)))
    assert sorted(got, key=_null_safe) == sorted(expected, key=_null_safe) and expected


def test_made_up_refusal_phrases(spark):
    # Made-up assistant answers for the test.
    rows = [(1, 1, "assistant", "Sorry, I CANNOT help with that."), (1, 2, "user", "sorry"),
            (2, 1, "assistant", "Great answer, thanks!"), (3, 1, "assistant", "I am unableto parse"),
            (4, 1, "assistant", None), (5, 1, "assistant", "\u0130stanbul GOOD")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in monitoring.text_descriptors(df).collect()}
    assert got[1].refusal and got[1].words == 6
    assert got[2].sentiment == 2 and not got[2].refusal
    assert not got[3].refusal and got[4].refusal is None and len(got) == 5
    assert got[5].words == 2 and got[5].sentiment == 1


def test_insert_new_only_first_write_wins(spark, any_folder, scratch):
    store = scratch + "/cards"
    first = card_jobs.insert_new_only(spark, any_folder, store=store)
    pdf = read_table(spark, any_folder, "card_transactions").toPandas()
    expected = pdf[pdf.trans_num.notna()].drop_duplicates("trans_num", keep="first")
    got = first.toPandas().set_index("trans_num").sort_index()
    exp = expected.set_index("trans_num")[got.columns].sort_index()
    assert len(got) == len(exp)
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)
    again = card_jobs.insert_new_only(spark, any_folder, store=store)
    assert again.count() == 0
    assert spark.read.parquet(store).count() == len(exp)


def test_load_card_history_appends(spark, sf0001, scratch):
    store = scratch + "/hist"
    n = read_table(spark, sf0001, "card_transactions").count()
    assert card_jobs.load_card_history(spark, sf0001, store=store).count() == n
    assert card_jobs.load_card_history(spark, sf0001, store=store).count() == 2 * n


def test_exploration_profile_keeps_hour_and_drops_card_number(spark, sf0001):
    card = read_table(spark, sf0001, "card_transactions")
    out = cards.preprocess_cards(card, dt.date(2025, 11, 1), keep=cards.EXPLORATION_COLUMNS)
    assert out.columns == cards.EXPLORATION_COLUMNS and "cc_num" not in out.columns
    hours = {r.trans_hour for r in out.select("trans_hour").distinct().collect()}
    assert hours and all(h is None or 0 <= h <= 23 for h in hours)
    assert cards.preprocess_cards(card, dt.date(2025, 11, 1)).columns == cards.SERVING_COLUMNS
