"""Batch jobs that combine sources and operators."""
