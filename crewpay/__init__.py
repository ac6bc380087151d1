"""Crew incentive analytics on Spark.

The package turns staffing, clock and sales data of store bakeries into
daily crew rosters, rebalanced crew shares, transaction credits, shrinkage
lookups, payroll extracts and change histories. Every operator is a
DataFrame transformation over all stores and dates at once.

Layout:

- ``config``: rule constants (earning codes, statuses, station sets).
- ``sources``: table readers with declared schemas.
- ``functions``: column expressions shared by the operators.
- ``operators``: the relational building blocks, one module per area.
- ``plans``: jobs that compose operators over a folder of tables.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__all__ = ["config"]
