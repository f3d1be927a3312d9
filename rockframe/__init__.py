"""rockframe: Spark-native feature engineering for rock-drill pressure recordings.

Raw sensor-file lines become one row per drilling cycle with three aligned
float series (``pdmp``, ``pin``, ``po``), which are trimmed to a common length
and turned into a 40-column feature table for fault classifiers.
"""

__version__ = "0.1.0"
