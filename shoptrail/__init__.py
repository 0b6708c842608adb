"""Clickstream analytics and page classification on Apache Spark."""
