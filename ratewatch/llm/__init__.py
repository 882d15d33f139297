"""Operators that prepare text corpora for language-model training.

Each module holds one operator: functions from DataFrames to DataFrames, and a
function of (spark, data_dir) that applies it to the whole landed table.
"""
