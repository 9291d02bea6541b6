"""Session, order and ad analytics on Spark.

Raw JSON-line logs of web sessions, orders and per-session feature
measurements are cleaned into typed tables, joined into one fact row per
session, and reported hourly by start hour, site, group, ad and browser.
Everything is a DataFrame transformation; the caller owns the SparkSession.
"""

__all__ = ["schemas"]
