"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; the jobs that read a
folder of tables are in :mod:`carlake.llm.jobs`.
"""
