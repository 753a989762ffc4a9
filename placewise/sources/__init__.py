"""Readers and type casting for the four sources: disability, income, health and education."""
