"""Lazy DataFrame transformations that implement each job's logic, independent of storage."""
