"""Preparing text and vectors for training language models."""
