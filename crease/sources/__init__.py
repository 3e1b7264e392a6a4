"""Readers and writers: the input tables and the headerless CSV layouts."""
