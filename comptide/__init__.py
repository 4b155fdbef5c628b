"""comptide: sales-compensation data jobs on Spark DataFrames.

The package expresses policy-commission work (payment ingest, policy summaries,
period-close clawbacks, payment credit, quota sync, lineage questions and
statements) as declarative Spark plans.  Every job takes DataFrames or a
folder of Parquet tables and returns DataFrames; nothing is collected to the
driver except bounded, small control values.
"""

__all__ = ["session", "constants"]
