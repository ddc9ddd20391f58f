"""Build current-state tables, history tables and audits from the outlet, product and order change logs."""
