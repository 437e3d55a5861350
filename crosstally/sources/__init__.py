"""Warehouse storage and readers for landed exports, lookup tables and feed responses."""
