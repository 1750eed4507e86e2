"""custodian: customer master data on Apache Spark.

Landing feeds (CRM JSON, marketing CSV, billing Parquet, support JSON) are
parsed into bronze tables under pinned schemas, standardized into typed
silver tables, split by data-quality rules, linked across systems and reduced
to one golden record per customer by survivorship rules.  Every step is a
``DataFrame -> DataFrame`` function that runs the same in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
