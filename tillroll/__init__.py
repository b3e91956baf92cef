"""tillroll: a retail snapshot lakehouse on Spark.

Raw API snapshots of products, users and carts are landed as dated bronze records, refined
into typed silver snapshots, merged into a star schema (SCD1 product dimension, SCD2 customer
dimension, date dimension and order-line facts) and reported on. Every step is a DataFrame
plan, so Catalyst prunes columns, pushes filters into the Parquet scans and picks join
strategies, and the work spreads over however many executors the cluster has.
"""

__all__ = ["session"]
