"""Address geocoding through an external provider or a gazetteer of known places."""
