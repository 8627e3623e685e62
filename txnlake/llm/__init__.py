"""Operators that turn a raw text corpus into training data: filtering, de-duplication,
decontamination, formatting, packing and vector search."""
