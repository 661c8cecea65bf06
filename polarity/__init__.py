"""Naive Bayes text classification and term analytics on Spark DataFrames.

The package turns labelled review text into sparse term features, trains
multinomial Naive Bayes models (with or without add-one smoothing, on raw
counts or TF-IDF weights), scores held-out or incoming reviews, and explains
the results through per-class term statistics and probability gaps.  Every
step is a DataFrame transformation built from Spark's own functions, so the
same code runs on a laptop and on a cluster.
"""

from polarity.config import NBConfig, STANDARD_CONFIGS

__all__ = ["NBConfig", "STANDARD_CONFIGS"]
