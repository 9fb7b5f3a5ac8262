"""Families of similar spectra against a plain comparison of all pairs, and connected groups of a graph."""

import random

import pytest
from chromaflow.operators.graph import components


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20, 60)] + [(1, i) for i in range(2, 10)] + [(5, 5), (None, 7), (2, 1)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()}
    assert found == {i: 20 for i in range(20, 61)} | {i: 1 for i in range(1, 10)}


def cosine(a, b):
    norm = sum(v * v for v in a.values()) ** 0.5 * sum(v * v for v in b.values()) ** 0.5
    return sum(v * b.get(m, 0) for m, v in a.items()) / (norm + 1e-10)
