"""Sinks that export the store to bulk-loader files and external graph databases."""
