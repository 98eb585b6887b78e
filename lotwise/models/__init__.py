"""Machine learning jobs trained on historical data: prediction, segmentation, anomaly scoring and allocation.

Features are built with DataFrame operations, and models are fitted with Spark ML on the full training set.
"""
