"""Operators that turn a raw text collection into training data for language models."""
