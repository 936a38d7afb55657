"""dealscope: Spark analytics for messy sales-deal and work-order boards.

The library reads raw board exports (flat tables or landed API pages), cleans
them into typed tables, scores their completeness, and computes funnel,
win/loss, sector, delivery, billing, receivable, linkage and risk reports.
Every operator is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
