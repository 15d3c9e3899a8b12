"""Readers and writers: log files, the event table, result tables and scratch space."""
