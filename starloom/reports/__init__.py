"""Read-only reports on sales, customers, products, sellers, deliveries and reviews."""
