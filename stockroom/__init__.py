"""stockroom: an e-commerce analytics warehouse built from Spark DataFrame jobs.

Raw shop feeds (orders, order items, stocked units, products, customers,
distribution centres and clickstream) land as append-only tables. The
package stages their current rows, keeps type-2 histories, publishes a star
schema (four dimensions, four facts including a gap-free daily inventory
ledger), refreshes facts incrementally, runs data-quality rules and serves
analytic reports over the result.

Sub-packages:

- ``functions``  column expressions (time parsing, hash keys, money, geometry,
  calendar and duration arithmetic);
- ``sources``    raw table schemas, landed-file loading and table storage;
- ``operators``  reusable DataFrame operators (current rows, type-2 history,
  size-checked lookups, keyed merges, quality checks);
- ``plans``      the published models, reports and jobs composed from them;
- ``streaming``  Structured Streaming versions of the clickstream and stock jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
