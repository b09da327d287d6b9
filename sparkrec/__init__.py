"""sparkrec: a location-aware restaurant recommender built on Spark.

The package turns raw review-site exports (nested review, business, user and
check-in records) into typed tables, normalises weekly check-in activity to
local time, tunes and trains a collaborative-filtering model, ranks each
user's best places in every region, prepares the lookup and chart tables a
profile page needs, and raises proximity alerts from a stream of user
positions.

Layout:

* ``sources``   - declared schemas, record readers, CSV and parameter files,
                  keyed table writes.
* ``functions`` - ``Column`` builders: text cleaning, labels, geo maths,
                  time-zone shifts, row ids.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming jobs (alerts, upserts).
"""

from sparkrec.session import build_session, workspace_dir

__all__ = ["build_session", "workspace_dir"]
