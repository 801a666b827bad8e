"""Readers and writers: raw order tables, prediction sets and text reports."""
