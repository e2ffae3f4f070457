"""Operators that prepare web text and conversations for training language models.

Each module holds one operator: a general function over DataFrames, and a thin query of
`(spark, folder)` that applies it to a landed table. Nothing outside this subpackage uses it.
"""
