"""Batch jobs and named reports; each report takes ``(spark, root)``, where
``root`` is the folder holding the landed tables."""
