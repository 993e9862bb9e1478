"""Record linkage for address variants, related accounts and merged places."""
