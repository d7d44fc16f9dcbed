"""Inventory and fire emissions combined into one historical dataset."""
