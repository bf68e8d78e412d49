"""Spark-native SMS delivery reports and all-text report exports."""
