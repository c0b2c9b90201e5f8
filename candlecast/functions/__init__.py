"""Column expressions shared by the jobs (time conversions, calendar fields, forecasts).

All functions return ``Column`` objects built from Spark's built-in functions, so
they stay inside whole-stage code generation.  Time expressions assume the
session time zone is UTC (``candlecast.session.build_session`` sets it).
"""
