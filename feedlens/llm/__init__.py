"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions of DataFrames; ``queries`` applies
them to whole tables with the settings used in production.
"""
