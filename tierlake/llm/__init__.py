"""Operators for preparing training text: formatting, sanitising, deduplicating,
decontaminating, mixing, sharding, searching, classifying and packing documents.

Each module holds one operator with a general DataFrame interface and one function of
``(spark, data_dir)`` that applies it to a whole table.
"""
