"""Warehouse inventory and order-fulfilment analytics on Spark."""
