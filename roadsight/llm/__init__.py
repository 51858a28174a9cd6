"""Preparation of text for training language models: filters, scores, near copies, leaks and packing."""
