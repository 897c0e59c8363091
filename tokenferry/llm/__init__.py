"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table (an id column and a text
column) and the job that applies it to a folder of Parquet tables.  Operators
read only the columns they are given, so extra columns never clash, and they
treat a null text as an empty one.
"""
