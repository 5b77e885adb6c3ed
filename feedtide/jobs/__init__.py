"""Batch jobs that modify a store. All can be safely interrupted and rerun at any point."""
