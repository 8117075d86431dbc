"""vaultline: a Spark-native fraud analytics pipeline for banking data.

Raw CSV sources are ingested incrementally (bronze), cleaned and
deduplicated into typed tables (silver), joined into a transaction fact
with per-account features and fraud signals (gold), and used to train and
score logistic-regression fraud models.  Every step is a DataFrame
operator; the jobs in :mod:`vaultline.plans` compose them over stored
tables.
"""

__version__ = "0.1.0"
