"""Preparation of text and vector corpora for model training.

Each module holds one operator over DataFrames; :mod:`keystamp.llm.queries`
applies them to the tables ``documents``, ``labels``, ``benchmark`` and
``embeddings`` of a folder.
"""
