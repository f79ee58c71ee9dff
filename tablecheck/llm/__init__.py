"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to whole tables. Text is processed in Arrow batches with numpy, so a task holds
one batch (and the words of one block of it) in memory.
"""
