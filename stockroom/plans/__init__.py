"""Batch jobs: stock, orders, sales, dispatch, staff, prices, quality checks, loads and models."""
