"""Business reports on sales, service and customers."""
