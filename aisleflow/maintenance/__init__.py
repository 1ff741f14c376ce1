"""Maintenance jobs that modify stored rows: rolling back faulty deliveries and erasing customer data."""
