"""innkeep: hotel operations analytics and batch change jobs on Apache Spark.

The package turns the day-to-day work of a hotel back office -- availability
searches, booking admission, check-in and check-out billing, payments,
housekeeping, master-data edits, spreadsheet imports, revenue and occupancy
reporting -- into DataFrame jobs over whole tables.  Every request that a
front desk would send one at a time is treated as a row of a request table,
so a point lookup becomes a join and an UPDATE becomes a batch transform
whose result equals applying the requests one by one in ``seq`` order.

Layout:

* ``sources``   -- declared schemas, table loading, snapshots and sinks.
* ``functions`` -- column expressions shared by the jobs (stay ends, trims,
  rounding, phone prefixes, ids).
* ``operators`` -- the DataFrame operators, grouped by business area.
* ``plans``     -- runnable jobs of ``(spark, data_dir)`` that load the
  tables, call the operators and write any outputs.
* ``streaming`` -- Structured Streaming versions of the audit counts and of
  the desk-request processor.
"""

AS_OF = "2025-07-01"
