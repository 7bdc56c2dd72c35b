"""Coin reference data: name history, listings and id changes."""
