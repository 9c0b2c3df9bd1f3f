"""Operators that turn crawled documents and chats into language-model training data."""
