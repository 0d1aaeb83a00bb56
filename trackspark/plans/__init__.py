"""Jobs over a folder of tables: each takes ``(spark, root)`` plus options and returns a DataFrame.

``root`` is a folder holding one ``<name>.parquet`` per table (``track_points``,
``track_archive``, ``window_samples``, ``scaler_stats``, ``store_meta``, ``model_weights``,
``model_registry``, ``case_requests``).
"""
