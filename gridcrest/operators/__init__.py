"""Reusable DataFrame transformations that `gridcrest.plans` composes into jobs."""
