"""Cleaning, warehouse, revenue, history and quality operators."""
