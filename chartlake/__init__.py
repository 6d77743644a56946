"""chartlake: music-chart ELT and dashboard analytics on Spark.

The package turns landed top-song feed documents into raw track and artist
tables, builds staging views, a track fact table and an artist dimension,
validates them with declarative data checks, and computes every dataset a
chart dashboard shows.  Every step is a plain ``DataFrame -> DataFrame``
function built from Spark's own operators, so the same code runs on a few
hundred rows in a test and on a cluster reading terabytes.

Layout:

* ``functions``  column expressions (price tiers, release ages, parsing)
* ``sources``    scans and sinks: feed documents, CSV exports, tables
* ``operators``  deduplication, models, dashboard queries, checks, audits
* ``plans``      jobs that chain operators and write tables, and the
                 ``(spark, tables_dir)`` query catalogue
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
