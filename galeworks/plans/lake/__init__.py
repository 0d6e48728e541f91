"""Inventory, backup, restore and comparison of the object store."""
