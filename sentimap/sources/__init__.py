"""Readers and writers: raw records, stored stages, CSV reports and named SQL views."""
