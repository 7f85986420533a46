"""Card-transaction features and shaping, all as JVM column expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.timeparse import utc_literal
from payrisk.functions.geo import haversine_km, planar_km, planar_km_literal
from payrisk.functions.timeparse import parse_card_time, parse_date_strict
from payrisk.schemas import CARD_TRANSACTIONS

FLOAT_COLUMNS = ["amt", "lat", "long", "merch_lat", "merch_long"]
INT_COLUMNS = {"zip": "int", "city_pop": "int", "is_fraud": "int", "unix_time": "bigint"}


def coerce_types(card: DataFrame) -> DataFrame:
    """Cast the card columns that exist to their declared types.

    Times and dates that do not parse become null; floats keep null and
    NaN; integers that are null or do not parse become 0; text is unchanged.
    """
    cols = set(card.columns)
    exprs: dict[str, Column] = {}
    if "trans_date_trans_time" in cols:
        exprs["trans_date_trans_time"] = parse_card_time(F.col("trans_date_trans_time").cast("string"))
    if "dob" in cols:
        exprs["dob"] = parse_date_strict(F.col("dob").cast("string"))
    for c in FLOAT_COLUMNS:
        if c in cols:
            exprs[c] = F.col(c).try_cast("double")
    for c, t in INT_COLUMNS.items():
        if c in cols:
            exprs[c] = F.coalesce(F.col(c).try_cast(t), F.lit(0).cast(t))
    return card.withColumns(exprs)


def fraud_totals(card: DataFrame, label: str = "is_fraud") -> list[Column]:
    """Aggregate expressions for the row and fraud totals of a card frame."""
    return [F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("frauds")]


def with_distance(card: DataFrame, out: str = "distance_km") -> DataFrame:
    return card.withColumn(out, haversine_km(F.col("lat"), F.col("long"),
                                             F.col("merch_lat"), F.col("merch_long")))


def haversine_distance(card: DataFrame) -> DataFrame:
    return with_distance(card).select("trans_num", "distance_km")


def planar_distance(card: DataFrame) -> DataFrame:
    args = (F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
    return card.select("trans_num", planar_km(*args).alias("distance"),
                       planar_km_literal(*args).alias("literal_distance"))


def age_at(dob_text: Column, as_of: date) -> Column:
    """Whole years from a 'yyyy-MM-dd' birth date to ``as_of`` (days // 365)."""
    d = parse_date_strict(dob_text.cast("string"))
    return F.floor(F.datediff(F.lit(as_of), d) / 365).cast("int")


def customer_age(card: DataFrame, as_of: date, calendar_year: int = 2025) -> DataFrame:
    d = parse_date_strict(F.col("dob").cast("string"))
    return card.select("trans_num", age_at(F.col("dob"), as_of).alias("age"),
                       (F.lit(calendar_year) - F.year(d)).cast("int").alias("age_by_year"))


def time_features(card: DataFrame) -> DataFrame:
    """Hour, weekday (Monday is 0), month and English day and month names."""
    t = parse_card_time(F.col("trans_date_trans_time"))
    return card.select(
        "trans_num", F.hour(t).cast("int").alias("trans_hour"),
        F.weekday(t).cast("int").alias("weekday"), F.month(t).cast("int").alias("trans_month"),
        F.date_format(t, "EEEE").alias("day_name"), F.date_format(t, "MMMM").alias("month_name"))


def ccn_len(cc_num: Column) -> Column:
    """Digits of the card number as stored (it stays text)."""
    return F.length(cc_num).cast("int")


def issuer_bin(cc_num: Column) -> Column:
    """The six-digit issuer prefix as an integer, null unless six digits."""
    p = F.substring(cc_num, 1, 6)
    return F.when(p.rlike("^[0-9]{6}$"), p.try_cast("int"))


def card_features(card: DataFrame) -> DataFrame:
    return card.select("trans_num", ccn_len(F.col("cc_num")).alias("ccn_len"),
                       issuer_bin(F.col("cc_num")).alias("bin"))


SERVING_COLUMNS = ["cc_num", "category", "amt", "is_fraud", "ccn_len", "distance_km", "age"]
# The exploration profile: no card number; merchant, demographics and hour kept.
EXPLORATION_COLUMNS = ["merchant", "category", "amt", "gender", "city", "state", "city_pop", "job", "is_fraud",
                    "ccn_len", "distance_km", "age", "trans_hour"]


def add_model_inputs(card: DataFrame, as_of: date) -> DataFrame:
    """Add card length, home-to-merchant distance and age."""
    return with_distance(card).withColumns({
        "ccn_len": ccn_len(F.col("cc_num")),
        "age": age_at(F.col("dob"), as_of),
    })


def preprocess_cards(card: DataFrame, as_of: date, keep: list[str] | None = None) -> DataFrame:
    """Serving-profile preprocessing: add the model inputs, keep only the
    model's columns (those present).  Values are not trimmed or re-cased.
    Pass ``keep=EXPLORATION_COLUMNS`` for the exploration profile."""
    out = add_model_inputs(card, as_of)
    if "trans_date_trans_time" in card.columns:
        out = out.withColumn("trans_hour", F.hour(parse_card_time(F.col("trans_date_trans_time").cast("string"))))
    keep = keep or SERVING_COLUMNS
    return out.select(*[c for c in keep if c in out.columns])


PREDICTION_RECORD_COLUMNS = ["cc_num", "merchant", "category", "amt", "first", "last", "gender",
                             "street", "city", "state", "zip", "lat", "long", "city_pop", "job",
                             "dob", "trans_num", "merch_lat", "merch_long", "is_fraud"]


def prediction_records(predicted: DataFrame, time_unit: str = "ms") -> DataFrame:
    """Shape predicted feed records for storage: the twenty source columns,
    event time from ``current_time`` (epoch ms, or s with ``time_unit='s'``),
    the prediction and the processing time."""
    ct = F.col("current_time").cast("bigint")
    ts = F.timestamp_millis(ct) if time_unit == "ms" else F.timestamp_seconds(ct)
    keys = [c for c in ("message_id", "row_index") if c in predicted.columns]
    return predicted.select(*keys, *PREDICTION_RECORD_COLUMNS,
                            ts.alias("trans_date_trans_time"),
                            F.col("prediction").cast("int"),
                            F.current_timestamp().alias("created_at"))


def previous_day(card: DataFrame, today: date) -> DataFrame:
    """The previous UTC day's card transactions, newest first."""
    t = parse_card_time(F.col("trans_date_trans_time"))
    lo = utc_literal(datetime(today.year, today.month, today.day)) - F.expr("INTERVAL 1 DAY")
    hi = utc_literal(datetime(today.year, today.month, today.day))
    out = card.withColumn("trans_time", t).filter((F.col("trans_time") >= lo) & (F.col("trans_time") < hi))
    keep = ["trans_num", "trans_time", "cc_num", "merchant", "category", "amt", "is_fraud"]
    if "prediction" in card.columns:
        keep.append("prediction")
    return out.select(*keep).orderBy(F.col("trans_time").desc(), F.col("trans_num").asc())


def previous_day_kpis(rows: DataFrame) -> DataFrame:
    """Dashboard figures of a day's rows; the flag is ``prediction`` when the
    rows carry it, else ``is_fraud``."""
    flag = F.col("prediction") if "prediction" in rows.columns else F.col("is_fraud")
    amt = F.when(~F.isnan("amt"), F.col("amt"))
    g = rows.agg(F.count(F.lit(1)).alias("transactions"), F.sum(amt).alias("total_amount"),
                 F.count_if(flag == 1).alias("fraud_transactions"),
                 F.sum(F.when(flag == 1, amt)).alias("fraud_amount"))
    return g.select("transactions", F.col("total_amount").cast("double"), "fraud_transactions",
                    F.coalesce(F.col("fraud_amount"), F.lit(0.0)).cast("double").alias("fraud_amount"))


def load_card_history(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Shape raw card rows for the card store: known columns only, in the
    declared order and types, times and dates parsed strictly, card number
    kept as text; other values unchanged (no trimming or NaN conversion).
    ``carry`` names extra columns to keep as they are (a row identity)."""
    present = set(raw.columns)
    out = []
    for f in CARD_TRANSACTIONS.fields:
        if f.name not in present:
            continue
        c = F.col(f.name)
        if f.name == "trans_date_trans_time":
            c = parse_card_time(c.cast("string"))
        elif f.name == "dob":
            c = parse_date_strict(c.cast("string"))
        else:
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return raw.select(*out, *(carry or []))


def first_per_key(batch: DataFrame, key: str, order_cols: list[str], keep: list[str]) -> DataFrame:
    """The first row of each key by ``order_cols``, as one aggregation
    (``min_by`` combines partially before the shuffle, so a key repeated a
    million times costs one partial row per task)."""
    payload = F.struct(*[F.col(c) for c in keep if c != key])
    order = F.struct(*[F.col(c) for c in order_cols])
    g = batch.groupBy(key).agg(F.min_by(payload, order).alias("_first"))
    return g.select(key, "_first.*").select(*keep)


def insert_new_only(batch: DataFrame, target: DataFrame | None, order_cols: list[str],
                    keep: list[str], key: str = "trans_num") -> DataFrame:
    """Rows to append so the first write of each key wins: the first row per
    key in batch order, minus keys already in ``target``."""
    first = first_per_key(batch.filter(F.col(key).isNotNull()), key, order_cols, keep)
    if target is not None:
        first = first.join(target.select(key).distinct(), key, "left_anti")
    return first
