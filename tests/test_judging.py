"""Held-out pairs, their ranks against brute force, and when a retrained model is published."""

import os

import numpy as np
import pytest
from rankfold.plans import jobs

EVENTS = "user_id string, movie_id string, rating double, type string, rating_timestamp timestamp"


def test_throughput_report(spark, sf_small):
    rows = jobs.training_throughput_report(spark, sf_small, steps=1).collect()
    assert [r["batch_size"] for r in rows] == [1000, 100_000] and len({r["n_vectors"] for r in rows}) == 1
    assert all(min(r) > 0 and r["snapshot_bytes"] > 25 * r["n_vectors"] for r in rows)
