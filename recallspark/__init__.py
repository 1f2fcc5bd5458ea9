"""recallspark: product-recall analytics on Spark.

Turns landed enforcement-API records into a typed recalls fact, rolls filings
up into real-world events, audits every step, and serves dashboard panels,
BI views and streaming rollups, all as DataFrame transforms.
"""

__version__ = "0.1.0"
