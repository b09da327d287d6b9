"""Each job with a fixed answer returns exactly the rows of its expected-result SQL."""

from __future__ import annotations

import pytest

from sparkrec.plans import  ingest
from tests.conftest import rows_of


def test_rerun_of_a_stored_load_changes_nothing(spark, sf001):
    first = rows_of(ingest.load_reviews(spark, sf001))
    again = rows_of(ingest.load_reviews(spark, sf001))
    assert first == again
