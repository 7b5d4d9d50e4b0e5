"""Stateless column expressions and schema helpers."""
