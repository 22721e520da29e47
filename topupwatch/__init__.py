"""Batch and streaming monitoring of recharge (top-up) orders on Apache Spark."""
