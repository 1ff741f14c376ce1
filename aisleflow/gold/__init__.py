"""Gold layer: serving tables for daily sales and low-stock alerts."""
