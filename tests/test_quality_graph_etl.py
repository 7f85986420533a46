"""Edge cases of the marts, quality checks and graph, and idempotent loads."""

import datetime as dt
from decimal import Decimal


from payrisk.operators import graph
from payrisk.schemas import TRANSACTIONS
from payrisk.sources.tables import read_table

T0 = dt.datetime(2025, 9, 10, 3, 0, 0)


def tx_frame(spark, rows):
    full = []
    for r in rows:
        d = dict(transaction_id=None, user_id=None, merchant_id=None, amount=None, currency="EUR", status="succeeded",
                 payment_method="card", card_last4=None, created_at=T0, updated_at=None, ip_address=None,
                 device_type=None, is_fraud=False, fraud_score=10, ml_fraud_probability=None)
        d.update(r)
        full.append(tuple(d[f.name] for f in TRANSACTIONS.fields))
    return spark.createDataFrame(full, TRANSACTIONS)


def users_frame(spark, ids):
    return spark.createDataFrame([(u, f"{u}@x", f"name {u}", "FR", 3, Decimal("10.00")) for u in ids],
                                 "user_id string, email string, name string, country string, "
                                 "total_transactions int, avg_amount decimal(15,2)")


def merchants_frame(spark, ids):
    return spark.createDataFrame([(m, f"shop {m}", "cat", "FR", 5) for m in ids],
                                 "merchant_id string, name string, category string, country string, risk_score int")


def test_fraud_network_depths_agree(spark, sf001):
    tx = read_table(spark, sf001, "transactions")
    users = read_table(spark, sf001, "users").select("user_id")
    d1 = graph.fraud_network(tx, users, depth=1).toPandas().sort_values(["user_id", "merchant_id"])
    d2 = graph.fraud_network(tx, users, depth=2).toPandas().sort_values(["user_id", "merchant_id"])
    assert len(d1) > 0 and d1.reset_index(drop=True).equals(d2.reset_index(drop=True))


def brute_paths(edges, max_hops):
    adj = {}
    for u, m, e in edges:
        adj.setdefault(("u", u), []).append((("m", m), e))
        adj.setdefault(("m", m), []).append((("u", u), e))
    out = []

    def walk(node, start, used):
        if node[0] == "m":
            out.append((start, node[1], len(used), tuple(used)))
        if len(used) == max_hops:
            return
        for nxt, e in adj.get(node, []):
            if e not in used:
                walk(nxt, start, used + [e])
    for u in {u for u, _, _ in edges}:
        walk(("u", u), u, [])
    return sorted(out, key=lambda p: (p[2], p[0], p[1], p[3]))


def test_three_hop_fraud_paths_match_brute_force(spark):
    edges = [("u1", "m1", "e1"), ("u1", "m1", "e2"), ("u2", "m1", "e3"), ("u2", "m2", "e4"), ("u3", "m2", "e5")]
    tx = tx_frame(spark, [dict(transaction_id=e, user_id=u, merchant_id=m, is_fraud=True) for u, m, e in edges])
    got = [(r.user_id, r.merchant_id, r.hops, tuple(r.edge_ids)) for r in graph.fraud_paths(tx, 3, 50).collect()]
    assert got == brute_paths(edges, 3)[:50]
    got2 = [(r.user_id, r.merchant_id, r.hops, tuple(r.edge_ids)) for r in graph.fraud_paths(tx, 2, 3).collect()]
    assert got2 == brute_paths(edges, 2)[:3]
