"""Relational building blocks the models are composed of."""
