"""The factor model: recovery of a planted matrix, cold rows, scoring and
the blocked per-state top-k against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest


def test_model_recommendations_hold_the_model_top_k(spark, sf001):
    from sparkrec.plans.model import model_recommendations, model_top_k_per_state

    top = {(r["user_id"], r["business_id"], r["user_pred_rating"]) for r in model_top_k_per_state(spark, sf001).collect()}
    served = model_recommendations(spark, sf001).collect()
    assert {(r["user_id"], r["business_id"], r["user_pred_rating"]) for r in served} == top
    assert len({r["uid"] for r in served}) == len(served) == len(top)
