"""Readers and writers for raw files, master directories, stored tables and models."""
