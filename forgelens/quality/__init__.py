"""Data quality rules, checks and audits for the raw tables and the warehouse built from them."""
