"""Readers and writers: tables in a folder, message streams, keyed stores and metric files."""
