"""Schemas, landing-file readers, table writers and write history."""
