"""Readers for sample sheets and gridded products, and table storage."""
