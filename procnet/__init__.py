"""procnet: procurement-audit analytics on Spark.

Contracts, agencies and suppliers from a relational extract become an audit graph held as
DataFrames (agencies, suppliers, modalities, contracts, supplier_links). Detectors over that
graph look for multi-agency suppliers, linked suppliers that share a buyer, repeat contracts
in a short window and purchases split to stay under the no-bid limit.
"""

__version__ = "0.1.0"
