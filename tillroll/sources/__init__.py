"""Source tables, the customer CSV drop and atomic table publishing."""
