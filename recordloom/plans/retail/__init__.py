"""Loyalty cards, the product catalog and product recommendations."""
