"""Operators for preparing language-model training text: counting, filtering, matching, scoring and mixing."""
