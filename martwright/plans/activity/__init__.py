"""Subscriber activity: the incremental order fact table and subscriber history."""
