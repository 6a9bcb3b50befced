"""portage: governed table migration on Spark.

DataFrame operators that profile legacy tables, flag sensitive columns, apply
reviewed transformation rules, load targets in full or incrementally, validate
and reconcile the result, discover keys and load order, fold reviewer
decisions, keep a hash-chained audit trail and publish column lineage.

Operators live in ``portage.operators``; ``portage.plans`` binds them to a
folder of Parquet tables as runnable jobs; ``portage.streaming`` holds the
Structured Streaming variants.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
