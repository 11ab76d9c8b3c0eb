"""Readers and writers: report export, site directory, boundary layers, publishing."""
