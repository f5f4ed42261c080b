"""Reusable DataFrame steps shared by the jobs in ``tessera.plans``."""
