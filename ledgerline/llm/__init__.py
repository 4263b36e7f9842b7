"""Preparing text, pages, vectors and chats for training language models."""
