"""Card-transaction anomaly analytics on PySpark.

The package learns each card's normal behaviour from a labelled history table,
groups new transactions into short per-card arrival windows, applies ten
prioritised rules and produces labelled alerts, history rows and monitoring
tables, in batch and with Structured Streaming.

Layout:

- ``sources``    readers and writers for topic dumps, Kafka, JDBC and parquet tables
- ``functions``  column-level helpers: strict JSON fields, time conversions
- ``operators``  DataFrame -> DataFrame building blocks (parsing, profiles,
                 windows, rules, detection, alerts, injection)
- ``plans``      named end-to-end jobs that read the tables from a folder
- ``streaming``  Structured Streaming jobs with checkpointed restarts
"""

from cardwatch.config import DetectorConfig, RULES, LABELS, label_of

__all__ = ["DetectorConfig", "RULES", "LABELS", "label_of"]
