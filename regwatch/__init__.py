"""Company-register risk screening on Spark.

The package turns bulk register files, landed API responses, officer
appointment histories, filed accounts documents and model replies into
bronze, silver and gold tables, scores every company with explainable risk
flags, and publishes a ranked watchlist with its supporting reports.

Layout:

- ``sources``: readers and writers for raw tables, CSV files and stored layers.
- ``functions``: column expressions shared by the operators (dates, JSON
  leaves, document text, hashing).
- ``operators``: ``DataFrame -> DataFrame`` building blocks, grouped by layer.
- ``plans``: end-to-end jobs that read the raw tables under a folder, run the
  operators and write the layers they own.
- ``streaming``: Structured Streaming versions of the incremental loaders.
"""

AS_OF = "2026-10-01"
