"""Schemas, readers, file loaders and output tables."""
