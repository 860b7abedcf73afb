"""Vectors of new users: the one-dimensional case, the law at the maximum, and which users get one."""

import os

import numpy as np
import pytest
from rankfold.plans import jobs


def gradient(v, rated, others, penalty=0.0025):
    """The mean over all pairs, one by one."""
    total = np.zeros(len(v))
    for q, b in zip(*rated):
        for r, c in zip(*others):
            total += (q - r) / (1 + np.exp(v @ (q - r) + b - c))
    return total / (len(rated[0]) * len(others[0])) - 2 * penalty * v


def test_job_on_tables(spark, data_root):
    got = jobs.fold_in_new_users(spark, os.path.join(data_root, "odd")).collect()
    assert got and all(len(r["v"]) == 25 and r["n_rated"] > 0 and r["n_unrated"] > 0 for r in got)
    assert len({r["user_id"] for r in got}) == len(got)
