"""Weather-station series on Spark: ingest diary pages and exports, encode,
validate, profile, aggregate, clean, diagnose and forecast many stations at once."""

__version__ = "0.1.0"
