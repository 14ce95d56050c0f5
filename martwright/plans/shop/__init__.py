"""Food shop pipelines for point-of-sale orders, order items, products, supplies, stores and customers."""
