"""txguard: payment-transaction risk analytics on Spark.

The package cleans exported transaction lines, derives balance and account
history features, keeps a registry of known-good accounts, profiles the data,
draws exact repeatable samples and splits, trains and compares MLlib
classifiers, tunes their decision thresholds, and scores transactions in
batch or as a stream.

Layout:

- ``functions``: column expressions (number parsing, text normalisation,
  feature formulas, seeded hash keys, risk bands).
- ``sources``: table readers, export discovery and ingestion, request body
  parsing, registry storage, report and model bundle storage.
- ``operators``: ``DataFrame -> DataFrame`` steps (cleaning, features,
  registry joins, profiles, sampling, scaling, neighbours, evaluation,
  thresholds, models, scoring).
- ``plans``: end-to-end jobs that read the tables from a folder and return a
  result DataFrame; one function per job.
- ``streaming``: the streaming scorer.
"""

__version__ = "0.1.0"
