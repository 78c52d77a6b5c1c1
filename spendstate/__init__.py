"""Per-user lifetime value (LTV) on Spark.

Aggregates a transaction archive into per-user spend and purchase counts (the
*seed*), then keeps those totals current over a stream of JSON transaction
messages, seeded either from a snapshot pinned at launch or from a keyed lookup
table. Around that core sit the jobs a data team needs to run it: decoding and
quarantining messages, republishing and archiving them, upserting and auditing
the lookup table, batch backfills, stream metrics and reports.

Layout:

* ``schemas``    -- declared schemas of every table and record.
* ``config``     -- session settings and the shared working folder.
* ``sources``    -- reading tables and topics, writing sinks, the lookup store.
* ``functions``  -- column expressions: JSON decode/encode, number conformance.
* ``operators``  -- DataFrame-to-DataFrame transformations.
* ``streaming``  -- the stateful running-total operator and streaming jobs.
* ``plans``      -- end-to-end jobs over a folder of tables, one per report.
"""

__version__ = "0.1.0"
