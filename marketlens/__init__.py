"""marketlens: campaign and customer analytics as Spark jobs.

The package is organised by role:

* ``sources``    - table schemas, readers, the marketing store, feed parsing and
                   transaction binding.
* ``functions``  - column-level helpers: rounding, safe ratios, text-to-instant
                   parsing, JSON field access.
* ``operators``  - DataFrame -> DataFrame transformations: KPIs, RFM scoring,
                   event analytics, attribution, identity stitching, models.
* ``plans``      - jobs that read a folder of tables and run an operator chain,
                   including the daily refresh batches that write their outputs.
* ``streaming``  - Structured Streaming jobs over the activity log and lead feed.
"""

__version__ = "0.1.0"
