"""Reusable, domain-agnostic DataFrame operators that tolerate skewed keys."""
