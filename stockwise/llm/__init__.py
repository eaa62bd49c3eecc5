"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents; ``queries`` holds
the jobs that apply them to the tables of one folder.
"""
