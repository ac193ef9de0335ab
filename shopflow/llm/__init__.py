"""Preparing text for language-model training: filtering, deduplication, mixing, scoring and packing.

Each module holds one operator over DataFrames; ``queries`` applies them to
whole tables. Nothing else in ``shopflow`` imports this subpackage.
"""
