"""Sampling, encoders, KNN imputation and the trained models."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payrisk.operators import encoding, knn, sampling
from payrisk.plans import ml as ml_jobs
from payrisk.sources.tables import read_table

AS_OF = dt.date(2025, 11, 1)


@pytest.fixture(scope="module")
def cards(spark, sf001):
    return sampling.with_row_id(read_table(spark, sf001, "card_transactions"))


def test_stratified_split_counts_and_reproducibility(cards):
    s1 = sampling.stratified_split(cards, "is_fraud", 0.2, 42).select("_rid", "is_fraud", "split").toPandas()
    s2 = sampling.stratified_split(cards, "is_fraud", 0.2, 42).select("_rid", "split").toPandas()
    s3 = sampling.stratified_split(cards, "is_fraud", 0.2, 7).select("_rid", "split").toPandas()
    assert len(s1) == cards.count() and s1["_rid"].is_unique
    for _, g in s1.groupby("is_fraud"):
        assert (g.split == "test").sum() == math.floor(0.2 * len(g) + 0.5)
    m = s1.merge(s2, on="_rid")
    assert (m.split_x == m.split_y).all()
    assert not (s1.sort_values("_rid").split.to_numpy() == s3.sort_values("_rid").split.to_numpy()).all()


def test_stratified_sample_sizes(cards):
    n = 1000
    s = sampling.stratified_sample(cards, n, "is_fraud", 42).toPandas()
    total, frauds = cards.count(), cards.filter("is_fraud = 1").count()
    want_f = min(max(1, int(n * frauds / total)), frauds)
    assert (s.is_fraud == 1).sum() == want_f and len(s) == n and s["_rid"].is_unique


def test_folds_are_balanced(cards):
    f = sampling.stratified_folds(cards, 10).select("is_fraud", "fold").toPandas()
    for _, g in f.groupby("is_fraud"):
        sizes = g.fold.value_counts().reindex(range(10), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def test_encoders_against_python(spark, sf001):
    card = read_table(spark, sf001, "card_transactions")
    pdf = card.toPandas()
    vocab = sorted(pdf.category.dropna().unique())
    enc = encoding.one_hot_encode(card).toPandas()
    assert list(enc.vocabulary.iloc[0]) == vocab[1:]
    for r in enc.head(300).itertuples():
        exp = [1.0 if r.category == v else 0.0 for v in vocab[1:]]
        assert list(r.encoded) == exp
    sc = encoding.standard_scale(card, ["amt", "city_pop"]).toPandas().set_index(pdf.index)
    x = pdf.amt.astype(float)
    exp = (x - x.mean()) / x.std(ddof=0)
    assert np.allclose(sc.amt_scaled.astype(float), exp, equal_nan=True)
    codes, unseen = encoding.label_encode(card, ["category", "gender"])
    codes = codes.toPandas().set_index("trans_num")
    g_vocab = sorted(pdf.gender.dropna().unique())
    row = pdf.dropna(subset=["gender"]).iloc[0]
    assert codes.loc[row.trans_num].gender_code.tolist()[0] == g_vocab.index(row.gender) \
        if isinstance(codes.loc[row.trans_num].gender_code, pd.Series) else \
        codes.loc[row.trans_num].gender_code == g_vocab.index(row.gender)
    assert {r.column_name: r.unseen for r in unseen.collect()} == {"category": 0, "gender": 0}
    mode = pdf.category.value_counts()
    top = min(v for v, n in mode.items() if n == mode.max())
    imp = encoding.impute_mode(card, ["category"]).toPandas()
    assert imp.category.isna().sum() == 0 and (imp.category == top).sum() == (pdf.category == top).sum() + pdf.category.isna().sum()


def test_vocabulary_is_numbered_across_tasks(spark):
    values = [f"{chr(97 + i * 7 % 26)}{i}" for i in range(500)] + ["é", "", None]
    df = spark.createDataFrame([(v,) for v in values * 2], "c string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["_v"]: r["_code"] for r in encoding.numbered_vocabulary(df, "c").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {v: i for i, v in enumerate(sorted(v for v in values if v is not None))}


def test_label_encode_unseen_values(spark):
    fit = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y"), ("d", "x")], "trans_num string, c string")
    df = spark.createDataFrame([("1", "x"), ("2", "y"), ("3", "zz"), ("4", None)], "trans_num string, c string")
    codes, unseen = encoding.label_encode(df, ["c"], fit)
    assert {r.trans_num: r.c_code for r in codes.collect()} == {"1": 0, "2": 1, "3": 0, "4": 0}
    assert unseen.first().unseen == 1


def knn_brute(pdf, feats, k=5):
    vals = pdf[feats].to_numpy(dtype=float)
    out = {}
    nf = len(feats)
    for i in range(len(pdf)):
        for j, f in enumerate(feats):
            if not np.isnan(vals[i, j]):
                continue
            cands = []
            for d in range(len(pdf)):
                if d == i or np.isnan(vals[d, j]):
                    continue
                both = ~np.isnan(vals[i]) & ~np.isnan(vals[d])
                p = both.sum()
                dist = math.sqrt(nf / p * ((vals[i, both] - vals[d, both]) ** 2).sum()) if p else math.inf
                cands.append((dist, pdf._rid.iloc[d], vals[d, j]))
            cands.sort(key=lambda t: (t[0], t[1]))
            if all(c[0] == math.inf for c in cands):
                cands, k_ = [(0, 0, v) for v in vals[~np.isnan(vals[:, j]), j]], None
            else:
                k_ = k
            out[(pdf._rid.iloc[i], f)] = float(np.mean([c[2] for c in cands[:k_]]))
    return out


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_impute_knn_matches_brute_force(spark, sf0001, monkeypatch, block_rows):
    monkeypatch.setattr(knn, "BLOCK_ROWS", block_rows)
    card = sampling.with_row_id(read_table(spark, sf0001, "card_transactions")).withColumn("trans_num", F.col("_rid"))
    # More gaps than the table has: a tenth of the rows misses some features, and some rows miss all or all but one.
    gap = F.pmod(F.xxhash64("_rid"), F.lit(300))
    card = card.select("trans_num", "_rid", *[
        F.when((gap < 10) & F.pmod(F.xxhash64("_rid", F.lit(c)), F.lit(2)).cast("boolean") | (gap == 20)
               | (gap == 21) & F.lit(c != "amt"), None).otherwise(F.col(c)).alias(c) for c in knn.KNN_FEATURES])
    pdf = card.select("trans_num", "_rid", *knn.KNN_FEATURES).toPandas()
    for c in knn.KNN_FEATURES:
        pdf[c] = pdf[c].astype(float)
    got = {(r.trans_num, r.feature): r.imputed for r in knn.impute_knn(card).collect()}
    exp = knn_brute(pdf, knn.KNN_FEATURES)
    assert got.keys() == exp.keys() and exp
    for key, v in exp.items():
        assert math.isclose(got[key], v, rel_tol=1e-9), key


def test_feature_transform_shape(spark, sf001):
    card = read_table(spark, sf001, "card_transactions")
    fm = encoding.CardFeatureModel.fit(card, AS_OF)
    out = fm.transform(card).select("features").toPandas()
    width = len(fm.feature_names())
    assert out.features.map(len).eq(width).all()
    assert not any(math.isnan(v) for row in out.features for v in row)
    assert fm.feature_names()[-4:] == ["amt", "ccn_len", "distance_km", "age"]


def test_bucketed_ranks_and_totals_equal_plain_windows(spark):
    from payrisk.operators import ranking
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 3).alias("k"),
                                     F.xxhash64("id").alias("h"), (F.col("id") % 7).alias("w"))
    plain = ranking.rank_within(df, "k", "h", "id", buckets=1).select("id", "_rank").toPandas().set_index("id")
    cut = ranking.rank_within(df, "k", "h", "id", buckets=16).select("id", "_rank").toPandas().set_index("id")
    assert plain.sort_index().equals(cut.sort_index())
    agg = df.groupBy("k", F.col("h").alias("v")).agg(F.sum("w").alias("w"))
    a = ranking.running_totals(agg, "k", "v", ["w"], buckets=1).toPandas().sort_values(["k", "v"]).reset_index(drop=True)
    b = ranking.running_totals(agg, "k", "v", ["w"], buckets=32).toPandas().sort_values(["k", "v"]).reset_index(drop=True)
    assert (a.cum_w.to_numpy() == b[a.columns].cum_w.to_numpy()).all()


def test_training_rows_are_dealt_to_all_cores(spark):
    """One part would leave the fitting of every model to a single task."""
    card = spark.range(4000).coalesce(1).select(F.format_string("%05d", "id").alias("_rid"),
                                                (F.col("id") % 10 == 0).cast("int").alias("is_fraud"))
    split = ml_jobs.split_cards(spark, card)
    parts = [r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 4000 and split.where("split = 'test'").count() == 800
    assert len(parts) == spark.sparkContext.defaultParallelism and max(parts) < 2 * 4000 / len(parts)
