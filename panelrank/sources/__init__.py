"""Readers and writers. All schemas are declared explicitly rather than inferred."""
