"""End-to-end jobs over a folder of input tables.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that store tables write them under the session's working folder (see
:mod:`sparkrec.session`). Lower-level entry points take explicit input and
output paths.
"""
