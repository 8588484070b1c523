"""Spark ML stages for feature engineering, classification and outlier detection.

Training: ``preprocessing`` and ``logistic`` use built-in aggregates and MLlib. ``forest`` and ``boosting`` grow
trees using the ``histograms`` passes over a ``training_set``. ``isolation`` fits one tree per group.

Inference: ``deployed`` loads the saved models, and ``ensemble`` broadcasts their trees to an Arrow UDF, which runs
the batch kernels in ``trees``, ``boxes`` and ``shapley``.
"""
