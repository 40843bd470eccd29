"""Operators that prepare text, pages, chats and embeddings for model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.
"""
