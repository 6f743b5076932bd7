"""Spark-native retail lakehouse: ingest, clean, marts, analytics, quality and streaming jobs."""
