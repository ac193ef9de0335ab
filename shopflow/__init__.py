"""shopflow: retail purchase processing on Apache Spark.

Purchases arrive as JSON payloads on a topic (or as typed files that land from
other systems). shopflow decodes and validates them, masks card numbers, and
fans each accepted purchase out to pattern, reward, high-price, department and
employee-audit destinations. The same DataFrame transforms run on batch tables
and on Structured Streaming, and a set of reports and history jobs (reward
totals, running points, purchase gaps, deduplication, offsets and lag) sit on
top of them.
"""

__all__ = ["schemas"]
