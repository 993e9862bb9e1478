"""Models trained on manual review labels, stored outcomes and the gazetteer."""
