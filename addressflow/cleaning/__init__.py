"""Clean, validate, key and deduplicate manually entered address records."""
