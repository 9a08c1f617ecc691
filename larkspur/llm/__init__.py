"""Jobs that prepare text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames, and a job of
``(spark, base_dir)`` that applies it to the tables below ``base_dir``.
"""
