"""Reports on price history, retailers and local competition."""
