"""Anomaly detection for network-connection records on Spark.

Records are parsed into 38-value feature vectors, assigned to the nearest
centre of an incrementally trained k-means model, compared with a
per-cluster distance threshold and labelled normal or anomalous.  Verdicts are
published to subscription channels and archived.  Every job is a DataFrame
plan, in batch or as a Structured Streaming query.
"""

__version__ = "0.1.0"
