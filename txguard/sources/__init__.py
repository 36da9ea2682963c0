"""Readers and writers: tables, export files, request bodies, stored state."""
