"""Cycle times, backlog, fulfilment checks and lot traceability derived from handheld scan events."""
