"""Tests comparing the training-data operators with brute-force results or public libraries."""
