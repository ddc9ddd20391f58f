"""Trips, temperature excursions and device health metrics derived from refrigerated-vehicle telemetry."""
