"""Logical plans: staging, intermediate relations, marts and analyses."""
