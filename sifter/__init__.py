"""sifter: turn raw operational change logs into trusted analytics on Apache Spark.

Layers:

* ``sources``   reading change-log tables (batch and streaming) and the stored layer folders;
* ``functions`` column expressions: text cleaning, safe typing, raw-record fingerprints, rules;
* ``operators`` DataFrame -> DataFrame building blocks: conform, flag, split, latest-per-key,
  size-checked lookups, distributed ranking, expectations and rule metrics;
* ``plans``     the retail configuration (suppliers, franchises, customers, transactions) and its
  silver, quarantine, sales and data-quality reports;
* ``streaming`` the triggered update job: bronze ingestion, silver upserts, quarantine appends and
  report publishing, with checkpoints so that a stopped run resumes.
"""

__version__ = "0.1.0"
