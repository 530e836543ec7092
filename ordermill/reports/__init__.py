"""Business reports on revenue, customers, categories and delivery."""
