"""escalade: support-ticket escalation risk analytics on Spark.

The package turns raw help-desk exports (tickets, ticket events, customers,
agents and a queue of scoring requests) into cleaned tables, per-ticket
activity and text features, trained and frozen classifiers, per-ticket
explanations and the worklists a support team acts on.  Every job is a
DataFrame-to-DataFrame function, so Spark plans, partitions and shuffles the
work; Python runs inside tasks only where a model has to be evaluated in
vectorised batches.

Layout:

* ``functions``  - column expressions (text cleaning, time parsing, title case)
* ``sources``    - table schemas, readers, writers and the table warehouse
* ``operators``  - DataFrame jobs: cleaning, features, text, quality,
  encoding, models, scoring, attribution, monitoring, narratives, requests
* ``plans``      - composed jobs that read a folder of raw tables
* ``streaming``  - Structured Streaming versions of cleaning and scoring
"""

__version__ = "0.1.0"
