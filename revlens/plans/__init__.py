"""Batch jobs taking ``(spark, input folder)``, with reference SQL stating their results."""
