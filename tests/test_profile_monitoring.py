"""Profiles, histograms, correlations, drift and approximate aggregates,
checked against pandas and NumPy brute force."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payrisk.operators import monitoring, profile
from payrisk.schemas import CARD_NUMERIC_COLUMNS
from payrisk.sources.tables import read_table

CUT = dt.datetime(2025, 10, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def card(spark, folder):
    return read_table(spark, folder, "card_transactions")


@pytest.fixture(scope="module")
def card_pd(card):
    return card.toPandas()


def _periods(pdf):
    t = pd.to_datetime(pdf["trans_date_trans_time"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    ok = t.notna() & (t.dt.strftime("%Y-%m-%d %H:%M:%S") == pdf["trans_date_trans_time"])
    return pdf[ok & (t < CUT)], pdf[ok & (t >= CUT)]


def test_describe_columns(card, card_pd):
    got = {r.column_name: r for r in profile.describe_columns(card).collect()}
    for c in CARD_NUMERIC_COLUMNS:
        x = card_pd[c].astype(float).dropna()
        g = got[c]
        assert g["count"] == len(x)
        assert math.isclose(g.mean, x.mean(), rel_tol=1e-9)
        assert math.isclose(g.std, x.std(ddof=1), rel_tol=1e-9)
        for q, v in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert math.isclose(getattr(g, q), float(np.quantile(x, v)), rel_tol=1e-9, abs_tol=1e-9)
    for c in [c for c in card_pd.columns if c not in CARD_NUMERIC_COLUMNS]:
        s = card_pd[c].dropna()
        vc = s.value_counts()
        top = min(v for v, n in vc.items() if n == vc.max())
        assert (got[c]["count"], got[c].distinct_count, got[c].top, got[c].freq) == (len(s), len(vc), top, vc.max())


def test_describe_columns_without_values(spark):
    df = spark.createDataFrame([(None, float("nan"), None, "x")], "amt double, lat double, city string, state string")
    got = {r.column_name: (r.kind, r["count"], r.distinct_count, r.top) for r in profile.describe_columns(df).collect()}
    assert got == {"amt": ("numeric", 0, None, None), "lat": ("numeric", 0, None, None),
                   "city": ("text", 0, 0, None), "state": ("text", 1, 1, "x")}


def test_correlation_matrix(card, card_pd):
    got = {(r.col_a, r.col_b): r.corr for r in profile.correlation_matrix(card).collect()}
    for a in CARD_NUMERIC_COLUMNS:
        for b in CARD_NUMERIC_COLUMNS:
            x, y = card_pd[a].astype(float), card_pd[b].astype(float)
            m = x.notna() & y.notna()
            exp = np.corrcoef(x[m], y[m])[0, 1] if m.sum() >= 2 and x[m].std() > 0 and y[m].std() > 0 else None
            if exp is None:
                assert got[(a, b)] is None
            else:
                assert math.isclose(got[(a, b)], exp, rel_tol=1e-7, abs_tol=1e-9), (a, b)
            assert got[(a, b)] == got[(b, a)]


def test_correlation_of_constant_and_short_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 1.0), (3.0, 5.0, None)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] is None and got[("a", "c")] is None and math.isclose(got[("a", "a")], 1.0)


def ks_brute(x, y):
    allv = np.sort(np.unique(np.concatenate([x, y])))
    fx = np.searchsorted(np.sort(x), allv, side="right") / len(x)
    fy = np.searchsorted(np.sort(y), allv, side="right") / len(y)
    return float(np.max(np.abs(fx - fy)))


def test_drift_ks(card, card_pd):
    ref, cur = _periods(card_pd)
    got = {r.column_name: r for r in monitoring.drift_ks(card, CUT).collect()}
    for c in monitoring.KS_COLUMNS:
        x, y = ref[c].astype(float).dropna().to_numpy(), cur[c].astype(float).dropna().to_numpy()
        d = ks_brute(x, y)
        g = got[c]
        assert (g.n_ref, g.n_cur) == (len(x), len(y))
        assert math.isclose(g.statistic, d, rel_tol=1e-12, abs_tol=1e-12)
        en = math.sqrt(len(x) * len(y) / (len(x) + len(y))) * d
        p = 1.0 if en < 0.1 else min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * en * en)
                                                           for k in range(1, 201))))
        assert math.isclose(g.p_value, p, rel_tol=1e-9, abs_tol=1e-12)
        assert g.drift == (p < 0.05)


def test_drift_psi(card, card_pd):
    ref, cur = _periods(card_pd)
    got = {r.column_name: r for r in monitoring.drift_psi(card, CUT).collect()}
    for c in monitoring.PSI_COLUMNS:
        r = ref[c].dropna().value_counts(normalize=True)
        k = cur[c].dropna().value_counts(normalize=True)
        vals = set(r.index) | set(k.index)
        psi = 0.0
        for v in vals:
            a, b = max(r.get(v, 0.0), 1e-4), max(k.get(v, 0.0), 1e-4)
            psi += (b - a) * math.log(b / a)
        assert math.isclose(got[c].psi, psi, rel_tol=1e-9), c
        assert got[c].drift == (psi >= 0.1)


def test_data_quality_profile(card, card_pd):
    ref, cur = _periods(card_pd)
    got = {r.column_name: r for r in monitoring.data_quality_profile(card, CUT).collect()}
    assert set(got) == set(card_pd.columns)
    for c in card_pd.columns:
        for side, part in (("ref", ref), ("cur", cur)):
            s = part[c]
            miss = s.isna()
            assert getattr(got[c], f"{side}_rows") == len(s)
            assert math.isclose(getattr(got[c], f"{side}_missing_percent"), 100.0 * miss.sum() / len(s))
            assert getattr(got[c], f"{side}_distinct") == s.dropna().astype(str).nunique() or \
                getattr(got[c], f"{side}_distinct") == s.dropna().nunique()
            if c in CARD_NUMERIC_COLUMNS:
                assert math.isclose(getattr(got[c], f"{side}_mean"), s.astype(float).mean(), rel_tol=1e-9)
            else:
                assert getattr(got[c], f"{side}_mean") is None


def test_feature_histograms_cover_every_value(card):
    h = profile.feature_histograms(card, dt.date(2025, 11, 1), fraud_only=True).toPandas()
    frauds = card.filter(F.col("is_fraud") == 1).count()
    per = h.groupby("feature")["count"].sum()
    assert per["amt"] <= frauds and per["ccn_len"] == frauds - card.filter(
        (F.col("is_fraud") == 1) & F.col("cc_num").isNull()).count()
    assert h["bin"].between(1, 50).all()
    amt = card.filter((F.col("is_fraud") == 1) & F.col("amt").isNotNull() & ~F.isnan("amt")).toPandas()["amt"]
    lo, hi = amt.min(), amt.max()
    width = (hi - lo) / 50
    bins = np.minimum(50, np.floor((amt - lo) / width) + 1).astype(int)
    exp = bins.value_counts().sort_index()
    got = h[h.feature == "amt"].set_index("bin")["count"].sort_index()
    assert exp.to_dict() == got.to_dict()


def test_exact_quantiles_against_numpy(spark):
    from payrisk.operators.ranking import exact_quantiles
    rows = [("a", float(v)) for v in [5, 1, 1, 3, 9, 9, 9, 2]] + [("b", 4.0)] + [("c", float(v)) for v in range(1000)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "k", "x", [0.25, 0.5, 0.99]).collect()}
    for k in "abc":
        xs = [x for kk, x in rows if kk == k]
        exp = tuple(float(np.quantile(xs, p)) for p in (0.25, 0.5, 0.99))
        assert all(math.isclose(a, b) for a, b in zip(got[k], exp)), k
