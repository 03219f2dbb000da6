"""Identity resolution: link accounts that belong to the same person, within a source and across all three."""
