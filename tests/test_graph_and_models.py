"""Fraud-ring components against union-find, and the two models against brute force and held-out data."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from fraudlens.operators import graph
from fraudlens.sources.tables import card_txns

from helpers import txn_rows


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, m in edges:
        parent[find(("d", d))] = find(("m", m))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    return list(groups.values())


def _expected(rows):
    edges = [(r["device_id"], r["merchant_id"]) for r in rows
             if r.get("fraud") == 1 and r.get("device_id") is not None and r.get("merchant_id") is not None]
    out = {}
    for comp in _union_find(edges):
        devices = sorted(x for k, x in comp if k == "d")
        if len(devices) >= 2:
            merchants = {x for k, x in comp if k == "m"}
            inside = [e for e in edges if e[0] in devices]
            out[devices[0]] = (len(devices), len(merchants), len(inside))
    return out


def test_components_small_graph(spark):
    rows = [
        {"device_id": "d1", "merchant_id": "m1", "fraud": 1}, {"device_id": "d2", "merchant_id": "m1", "fraud": 1},
        {"device_id": "d2", "merchant_id": "m2", "fraud": 1}, {"device_id": "d3", "merchant_id": "m2", "fraud": 1},
        {"device_id": "d4", "merchant_id": "m3", "fraud": 1}, {"device_id": "d5", "merchant_id": "m3", "fraud": 0},
        {"device_id": "d6", "merchant_id": None, "fraud": 1}, {"device_id": "d7", "merchant_id": "m4", "fraud": 1},
        {"device_id": "d8", "merchant_id": "m4", "fraud": 1}, {"device_id": "d8", "merchant_id": "m4", "fraud": 1},
    ]
    out = {r.component_id: (r.devices, r.merchants, r.fraud_rows) for r in graph.fraud_ring_components(txn_rows(spark, rows)).collect()}
    assert out == {"d1": (3, 2, 4), "d7": (2, 1, 3)}


def test_components_match_union_find(spark, sf01):
    tx = card_txns(spark, sf01)
    rows = [r.asDict() for r in tx.select("device_id", "merchant_id", "fraud").collect()]
    out = {r.component_id: (r.devices, r.merchants, r.fraud_rows) for r in graph.fraud_ring_components(tx).collect()}
    assert out == _expected(rows)


def _chain(spark, names):
    # A path device0 - m0 - device1 - m1 - ... : one component whose diameter is the path length.
    pairs = [(names[i], f"m{i:04d}") for i in range(len(names) - 1)] + [(names[i + 1], f"m{i:04d}") for i in range(len(names) - 1)]
    return spark.createDataFrame(pairs, "device_id string, merchant_id string")


def test_long_chain_converges_in_few_rounds(spark):
    names = [f"d{i:04d}" for i in range(256)]
    # Propagating the smallest label one hop per round would take 255 rounds; the star steps
    # need a number of rounds logarithmic in the chain's length.
    labels = graph.device_components(_chain(spark, names), max_rounds=12).collect()
    assert len(labels) == 256 and {r.label for r in labels} == {"d0000"}


def test_shuffled_chain_and_hub_match_union_find(spark):
    import random

    names = [f"d{i:04d}" for i in range(120)]
    random.Random(11).shuffle(names)
    chain = _chain(spark, names)
    # A hub merchant shared by 200 devices, and a separate pair.
    hub = spark.createDataFrame([(f"h{i:03d}", "hub") for i in range(200)] + [("x1", "solo"), ("x2", "solo")],
                                "device_id string, merchant_id string")
    edges = chain.unionByName(hub)
    labels = {r.device_id: r.label for r in graph.device_components(edges, max_rounds=12).collect()}
    expect = {}
    for comp in _union_find([(r.device_id, r.merchant_id) for r in edges.collect()]):
        devices = sorted(x for k, x in comp if k == "d")
        expect.update({d: devices[0] for d in devices})
    assert labels == expect


def test_no_fraud_rows_give_no_components(spark):
    rows = [{"device_id": "d1", "merchant_id": "m1", "fraud": 0}, {"device_id": "d2", "merchant_id": "m1", "fraud": None}]
    assert graph.fraud_ring_components(txn_rows(spark, rows)).count() == 0


def _newton_logit(x, y, iters=50):
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        w = w + np.linalg.solve(hess, grad)
    return w
