"""Reporting on the marts: standard analyst queries, summary metrics and the KPI catalogue."""
