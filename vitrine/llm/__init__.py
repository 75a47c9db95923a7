"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions of DataFrames; ``queries`` binds
them to the tables of a data folder.
"""
