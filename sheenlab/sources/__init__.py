"""Readers and writers: raw input tables, zone tables, CSV and text exports."""
