"""Sales reports on stores, products, customers and baskets."""
