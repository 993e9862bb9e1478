"""Reports on source data quality, geocoder performance and stored table integrity."""
