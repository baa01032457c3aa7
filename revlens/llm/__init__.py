"""Operators for preparing text corpora to train language models on, each a Spark job.

Every module holds one operator with its own general interface and one thin job taking
``(spark, folder of tables)`` that applies it to the whole table it is meant for.
"""
