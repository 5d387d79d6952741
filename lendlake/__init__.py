"""Lending analytics on Spark.

Raw consumer-lending extracts (customers, loan applications, disbursements and
installments, plus two change feeds) are cleaned into a typed layer, split from
rows with broken foreign keys, and measured: approval, time to disbursement,
delinquency and a loan-book toolkit built on them.  Every step is a DataFrame
transformation that Spark plans and distributes; nothing passes through the
Python driver except control values and tiny result tables.

Packages:

* ``functions``  column expressions: strict parsing, flags, month labels, rates
* ``operators``  generic DataFrame operators: dedup, foreign-key split,
  segmented aggregates, histograms
* ``sources``    raw extract readers and table/CSV sinks
* ``plans``      the lending layer: cleaning, metrics, loan book, audits,
  change-feed merges and models
* ``streaming``  Structured Streaming jobs over the change feeds
* ``jobs``       one callable per published query, taking (spark, source_dir)
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
