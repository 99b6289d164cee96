"""Spark utilities shared across operators."""
