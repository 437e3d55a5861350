"""Ingestion of landed exports and feed responses into the raw tables."""
