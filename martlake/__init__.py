"""martlake: a Spark-native retail analytics library.

Raw sales, inventory, product and store feeds of several connectors are
deduplicated, cleaned, keyed and harmonized into one star schema; business
measures, data tests, quality scoring, masking, lineage, drift monitoring,
experiment analysis and model evaluation run as DataFrame jobs over it.
"""

__version__ = "0.1.0"
