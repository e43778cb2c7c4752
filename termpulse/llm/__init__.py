"""Preparing web pages and documents as training text for language models.

Each module holds one operation on DataFrames of pages or documents;
``jobs`` applies them to a folder of tables.
"""
